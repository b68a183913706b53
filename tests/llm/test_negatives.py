"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm.negatives import bounds, coded, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, units string"


def all_pairs(rows, every):
    known = {}
    for i, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            known[i] = (label, np.floor(256 * np.float32(vector).astype(float)))
    found = []
    for a, (label, vector) in known.items():
        if a % every:
            continue
        order = sorted((-int(vector @ v), i) for i, (_, v) in known.items() if i != a)
        for p, positive in [x for x in order if known[x[1]][0] == label][:5]:
            fits = [x for x in order if known[x[1]][0] != label and -80 * p <= -100 * x[0] <= -100 * p]
            found += [(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(fits[:5])]
    return sorted(found)


def random_rows(n, size, seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, size))
    vectors = centres[rng.integers(0, 6, n)] + rng.standard_normal((n, size))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    return [(i, v.tolist(), int(rng.integers(0, 4)), "x", "y") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("size", [5, 64, 100])
@pytest.mark.parametrize("chunk", [32_768, 7])
def test_equals_all_pairs(spark, size, chunk):
    rows = random_rows(400, size, size)
    # Ties: many rows with the same vector, and vectors without length.
    rows += [(i, rows[10][1], i % 4, "x", "y") for i in range(400, 440)] + [(i, [0.0] * size, i % 4, "x", "y") for i in range(440, 450)]
    broken = rows[20][1][:-1]
    rows += [(500, None, 1, "", ""), (510, [*broken, None], 1, "", ""), (520, [*broken, float("nan")], 1, "", ""),
             (530, [*broken, float("inf")], 1, "", ""), (540, rows[20][1], None, "", "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, chunk=chunk)
    assert sorted(tuple(r) for r in got.collect()) == all_pairs(rows, 10)


def test_intervals_hold_every_score():
    rng = np.random.default_rng(2)
    units = np.floor(rng.standard_normal((300, 128)) * rng.choice([1, 50, 3000], (300, 1)))
    vectors = coded(np.arange(300), np.zeros(300, int), units)
    least, most = bounds(vectors.part(0, 100), vectors)
    scores = units[:100] @ units.T
    assert (least <= scores).all() and (scores <= most).all()
    assert ((most - least) < 4 * vectors.length[:100, None] * vectors.length).mean() > 0.99


def test_empty_tables_repeated_ids_and_few_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    one = spark.createDataFrame([(0, [1.0], 1, "", "")], SCHEMA)
    assert hard_negatives(one, F.col("vec_id") % 10 == 0).count() == 0
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, [0.45], 2), (2, [0.45], 2)]
    got = hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") == 0)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 1, 2, 128 * 256, 115 * 256), (0, 1, 2, 2, 128 * 256, 115 * 256)]
