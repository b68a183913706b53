"""Importance resampling: draw the documents that read most like a target corpus.

Every run of one to three words is a feature and falls into a bucket by its CRC-32.
A bucket that is more frequent in the target than in the documents has a positive gain,
and a document's weight is the sum of its features' gains.  Gumbel noise on the weights
makes taking the highest scores a draw without replacement, in proportion to importance.

The texts are read twice: once to count buckets, once to weigh documents.  Only the
bucket counts, whose number is a parameter, leave the tasks before that.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.crc import RunningCrc, part
from pricelens.llm.tables import keep
from pricelens.llm.text import whole

LONGEST_RUN = 3
#: Bytes of text that are scanned together, and words whose features are taken together.
SCAN_BYTES = 1 << 20
STEP_WORDS = 1 << 18
#: Keeps digits, small letters and all bytes beyond ASCII; lowers A-Z; all else parts words.
TO_WORDS = bytes(b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def normal_form(text: str | None) -> bytes:
    """The text's words with one space between them."""
    return b" ".join((text or "").encode().translate(TO_WORDS).split())


def scans(texts: pa.Array) -> Iterator[list[bytes]]:
    """Normal forms in groups of about a million bytes; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        group.append(normal_form(text.as_py()))
        size += len(group[-1])
        if size >= SCAN_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def word_counts(forms: list[bytes]) -> np.ndarray:
    return np.array([form.count(b" ") + 1 if form else 0 for form in forms], np.int64)


def feature_buckets(forms: list[bytes], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document number and bucket of every feature of the given texts."""
    raw = b" ".join(form for form in forms if form)
    if not raw:
        return
    running = RunningCrc(raw)
    ends = np.append(np.flatnonzero(np.frombuffer(raw, np.uint8) == 32), len(raw))
    starts = np.append(0, ends[:-1] + 1)
    before, upto = running.prefix(starts), running.prefix(ends)
    doc = np.repeat(np.arange(len(forms)), word_counts(forms))
    for first in range(0, len(ends), STEP_WORDS):
        last = min(first + STEP_WORDS, len(ends))
        for more in range(LONGEST_RUN):
            at = np.arange(first, min(last, len(ends) - more))
            at = at[doc[at] == doc[at + more]]
            crc = part(before[at], upto[at + more], ends[at + more] - starts[at])
            yield doc[at], crc % np.uint32(buckets)


def count_batches(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for forms in scans(batch["text"]):
                for _, bucket in feature_buckets(forms, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    return count


def weigh_batches(gains: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for forms in scans(batch["text"]):
                weight = np.zeros(len(forms), np.int64)
                for doc, bucket in feature_buckets(forms, len(gains)):
                    upto = np.append(0, np.cumsum(gains[bucket]))
                    edges = np.searchsorted(doc, np.arange(len(forms) + 1))
                    weight += np.diff(upto[edges])
                counts.append(word_counts(forms))
                weights.append(weight)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(np.concatenate(counts)), pa.array(np.concatenate(weights))],
                names=["doc_id", "n_words", "weight"],
            )

    return weigh


def bucket_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket, n``: how many features of all texts fall into each bucket."""
    counted = texts.mapInArrow(count_batches(buckets), "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """Gain of every bucket in thousandths: the logarithm of its smoothed share in the target by that in the documents."""
    spark = docs.sparkSession
    known = (
        spark.range(buckets)
        .withColumnRenamed("id", "bucket")
        .join(bucket_counts(docs, buckets).withColumnRenamed("n", "s"), "bucket", "left")
        .join(bucket_counts(target, buckets).withColumnRenamed("n", "t"), "bucket", "left")
        .fillna(0)
        .toPandas()
        .sort_values("bucket")
    )
    s, t = known["s"].to_numpy(float), known["t"].to_numpy(float)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row of ``docs``.

    ``rank`` counts from 1 for the drawn documents, best score first, and is null for all
    others.  ``percent`` of the documents with ``least_words`` or more are drawn, rounded
    down; ties go to the smaller id.  Missing and empty texts have no features and weight 0.
    Rows without an id have no score and are never drawn.  Rows that share an id are drawn
    on their own.  With an empty target, buckets that are frequent in the documents lose.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole("text").alias("text"))
    gains = bucket_gains(texts.select("text"), target.select(whole("text").alias("text")), buckets)
    weighed = texts.mapInArrow(weigh_batches(gains), "doc_id long, n_words long, weight long")
    # A run of n words can start at each word that has n - 1 more after it.
    runs = sum((F.greatest(F.col("n_words") - more, F.lit(0)) for more in range(1, LONGEST_RUN)), F.col("n_words"))
    scored = keep(
        weighed.select(
            "doc_id", "n_words", runs.alias("n_features"), "weight", (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score")
        ),
        "importance-scores",
    )
    return ranked(scored, (F.col("n_words") >= least_words) & F.col("score").isNotNull(), percent)


def ranked(scored: DataFrame, may_be_drawn: Column, percent: int) -> DataFrame:
    """Add ``rank``.  Ranges of scores are sorted apart; their sizes, one row each, place them."""
    order = [F.col("open").desc(), F.col("score").desc(), F.col("doc_id")]
    in_order = (
        scored.withColumn("open", F.coalesce(may_be_drawn, F.lit(False)))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
    )
    placed = keep(in_order.withColumn("part", F.shiftright("place", 33)), "importance-order")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"), F.count_if("open").alias("n_open"))
    parts = parts.select(
        "part",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"),
        F.floor(F.sum("n_open").over(Window.partitionBy()) * percent / 100).alias("n_drawn"),
    )
    rank = F.col("offset") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(F.broadcast(parts), "part").select(
        *scored.columns, F.when(F.col("open") & (rank <= F.col("n_drawn")), rank).cast("long").alias("rank")
    )
