"""Importance resampling against a plain count of every feature."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm.crc import RunningCrc, part
from pricelens.llm.importance import resample

SCHEMA = "doc_id long, text string, n string, score string, part string"


def features(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def expected(rows, target, percent):
    known = [(i, *features(text)) for i, text, *_ in rows]
    s = Counter(f for _, _, found in known for f in found)
    t = Counter(f for text in target for f in features(text)[1])
    total_s, total_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = [math.floor(1000 * math.log((t[k] + 1) * total_s / ((s[k] + 1) * total_t))) for k in range(10000)]
    out = []
    for i, n_words, found in known:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[f] for f in found)
        out.append([i, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    drawn = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(drawn[: percent * len(drawn) // 100])}
    return sorted((*r, ranks.get(r[0])) for r in out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = [f"Wort{i}" for i in range(60)] + ["é", "ÉCOLE", "x_y", "a-b", "7", "\U0001f600"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([5, 19, 20, 21, 80, 300]))) for _ in range(120)]
    texts += [None, "", " \n.,;", "one", texts[0], texts[0], "w" * 5000 + " " + "v" * 70, "long text, " * 150_000]
    return [(i * 3, text, "x", "y", "z") for i, text in enumerate(texts)]


def test_checksums_of_parts_equal_zlib():
    raw = random.Random(1).randbytes(20_000)
    edges = np.array([[0, 0], [0, 20_000], [20_000, 20_000], [63, 64], [64, 128], [1, 4097], [5, 8], [130, 19_999]])
    running = RunningCrc(raw)
    found = part(running.prefix(edges[:, 0]), running.prefix(edges[:, 1]), edges[:, 1] - edges[:, 0])
    assert found.tolist() == [zlib.crc32(raw[a:b]) for a, b in edges]


@pytest.mark.parametrize("percent", [5, 60])
def test_equals_plain_counts(spark, rows, percent):
    target = ["Wort1 wort2 wort3 école", None, "", "Wort5 wort6 " * 30]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = sorted(tuple(r) for r in resample(docs, items, percent).collect())
    assert got == expected(rows, target, percent)


def test_draws_what_reads_like_the_target(spark):
    like = [(i, "the cat sat on the mat and " * 5) for i in range(10)]
    other = [(i, "stock prices fell again on " * 5) for i in range(10, 100)]
    docs = spark.createDataFrame(like + other, "doc_id long, text string")
    target = spark.createDataFrame([("a cat sat on the mat",)] * 50, "text string")
    assert {r.doc_id for r in resample(docs, target, 10).where("rank is not null").collect()} == set(range(10))


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none).count() == 0
    words = "some words that are read twice " * 5
    docs = spark.createDataFrame([(None, words), (4, words), (4, words)], "doc_id long, text string")
    got = resample(docs, none, 100).orderBy(F.col("rank").asc_nulls_last()).collect()
    assert [(r.doc_id, r["rank"]) for r in got] == [(4, 1), (4, 2), (None, None)]
    assert got[2].score is None and len({r.weight for r in got}) == 1
