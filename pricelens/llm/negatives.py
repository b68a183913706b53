"""Hard negatives: for an anchor and a row of its class, the closest rows of other classes.

Vectors are compared by the inner product of their whole-number components.  Before a
pair is multiplied out, short codes bound its score.  A vector is rotated, and the signs
of its components are a one-bit code; how well the vector aligns with that code is
stored, and what the code leaves over is coded again, a few times.  Counting the bits in
which two codes differ then estimates the score, and by the Cauchy-Schwarz inequality the
error is at most the product of the lengths left over.  Only pairs whose interval reaches
the wanted range are scored, so no result depends on the codes.

Every task compares its rows with a chunk of anchors, whose size is a parameter, and
passes on the best few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricelens.llm.tables import keep

#: One-bit codes for each vector; a code leaves about 0.6 of the length before it.
CODES = 5
#: Anchors and rows that are compared in one step.
ANCHOR_STEP, ROW_STEP = 64, 1024
#: Components count as at most this size, so that scores stay exact.
LARGEST = 1 << 22
#: Share of the two lengths by which bounds are widened for rounding.
ROUNDING = 1e-5


class Coded(NamedTuple):
    """Vectors with their codes: packed signs, alignments, length and length left over."""

    ids: np.ndarray
    labels: np.ndarray
    units: np.ndarray
    bits: np.ndarray
    aligned: np.ndarray
    length: np.ndarray
    rest: np.ndarray

    def part(self, start: int, end: int) -> Coded:
        return Coded(*(column[start:end] for column in self))


@lru_cache(maxsize=2)
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def coded(ids: np.ndarray, labels: np.ndarray, units: np.ndarray) -> Coded:
    """Codes of whole-number vectors, one in each row of ``units``; their width is a multiple of 64."""
    width = units.shape[1]
    left = units @ rotation(width)
    length = np.linalg.norm(left, axis=1)
    bits, aligned = [], []
    for _ in range(CODES):
        signs = left >= 0
        bits.append(np.packbits(signs, axis=1).view(np.uint64))
        aligned.append(np.abs(left).mean(axis=1))
        left = left - np.where(signs, 1.0, -1.0) * aligned[-1][:, None]
    return Coded(ids, labels, units, np.stack(bits, 1), np.stack(aligned, 1), length, np.linalg.norm(left, axis=1))


def bounds(a: Coded, b: Coded) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of every pair of a row of ``a`` and a row of ``b``."""
    # Two codes that differ in d of all places have the product width - 2 d.
    estimate = a.units.shape[1] * np.outer(a.aligned.sum(axis=1), b.aligned.sum(axis=1))
    weight = b.aligned.astype(np.float32)
    for i in range(a.bits.shape[1]):
        differ = np.zeros(estimate.shape, np.float32)
        for j in range(b.bits.shape[1]):
            for x, y in zip(a.bits[:, i].T, b.bits[:, j].T, strict=True):
                differ += np.bitwise_count(x[:, None] ^ y) * weight[:, j]
        estimate -= differ * (2 * a.aligned[:, i, None])
    # Coded parts are at most as long as the vectors and what is left over of them together.
    error = (a.length + a.rest)[:, None] * b.rest + a.rest[:, None] * b.length + ROUNDING * a.length[:, None] * b.length
    return estimate - error, estimate + error


class Best:
    """The best few rows for each anchor and range, as they are met."""

    def __init__(self, anchors: Coded, low: np.ndarray, high: np.ndarray, same_label: bool, count: int) -> None:
        """``low`` and ``high`` hold the ranges of scores: one row for each anchor."""
        self.anchors, self.low, self.high, self.same_label, self.count = anchors, low, high, same_label, count
        self.found = [np.zeros((0, 4), np.int64) for _ in range(low.shape[1])]
        self.floor = low.copy()

    def meet(self, rows: Coded) -> None:
        for start in range(0, len(self.anchors.ids), ANCHOR_STEP):
            some = self.anchors.part(start, start + ANCHOR_STEP)
            least, most = bounds(some, rows)
            wanted = (some.labels[:, None] == rows.labels) == self.same_label
            wanted &= some.ids[:, None] != rows.ids
            floor, high = self.floor[start : start + ANCHOR_STEP], self.high[start : start + ANCHOR_STEP]
            wanted &= (most >= floor.min(axis=1)[:, None]) & (least <= high.max(axis=1)[:, None])
            anchor, row = np.nonzero(wanted)
            score = np.einsum("ij,ij->i", some.units[anchor], rows.units[row]).astype(np.int64)
            for k in range(self.low.shape[1]):
                hit = (score >= floor[anchor, k]) & (score <= high[anchor, k])
                if hit.any():
                    new = np.stack([anchor[hit] + start, score[hit], rows.ids[row[hit]], np.full(hit.sum(), k)], 1)
                    self.found[k] = self.best(np.concatenate([self.found[k], new]))
                    self.raise_floor(k)

    def best(self, rows: np.ndarray) -> np.ndarray:
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        return rows[place < self.count]

    def raise_floor(self, k: int) -> None:
        """An anchor with enough rows needs no worse ones."""
        last = np.arange(len(self.found[k])) - np.searchsorted(self.found[k][:, 0], self.found[k][:, 0]) == self.count - 1
        full = self.found[k][last]
        self.floor[full[:, 0], k] = full[:, 1]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Equally long lists as rows, filled up with zeros to a multiple of 64."""
    units = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)
    return np.pad(units, ((0, 0), (0, -width % 64))).astype(np.float64)


def read_coded(batch: pa.RecordBatch, width: int) -> Coded:
    return coded(np.asarray(batch["vec_id"]), np.asarray(batch["label"]), matrix(batch["units"], width))


def meet_batches(
    anchors: Coded, low: np.ndarray, high: np.ndarray, same_label: bool, count: int, width: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(anchors, low, high, same_label, count)
        for batch in batches:
            for start in range(0, batch.num_rows, ROW_STEP):
                best.meet(read_coded(batch.slice(start, ROW_STEP), width))
        found = np.concatenate(best.found)
        yield pa.record_batch(
            [pa.array(anchors.ids[found[:, 0]]), *(pa.array(found[:, k]) for k in (3, 2, 1))],
            names=["anchor_id", "range", "vec_id", "score"],
        )

    return meet


def whole_numbers(vectors: DataFrame, scale: int, label: Column) -> DataFrame:
    """``vec_id, label, units``: the rows that take part, with components times ``scale``, rounded down."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("parts", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    size = F.lit(float(LARGEST))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"), parts.alias("parts"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("parts").isNotNull())
        .where(finite)
        .select(
            "vec_id",
            "label",
            F.transform("parts", lambda x: F.greatest(-size, F.least(size, F.floor(x * scale).cast("double"))).cast("int")).alias("units"),
        )
    )


def top(rows: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best ``count`` rows of each key with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column | None = None,
    scale: int = 256,
    count: int = 5,
    least_percent: int = 80,
    chunk: int = 32_768,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Each anchor's positives are the best ``count`` other rows of its label; fewer if there
    are fewer.  A positive's negatives are the best ``count`` rows of other labels whose
    score is at most the positive's and at least ``least_percent`` percent of it.  Ties go to the smaller id.

    Rows without an id, label or vector, or with a missing or infinite component, take no
    part.  Shorter vectors count as filled up with zeros.  A component counts as at most
    2 ** 22 after scaling.  Rows that repeat an id count each, but never for an anchor of
    that id, which is searched for once, by its least label and vector.

    ``is_anchor`` and ``label`` are expressions on ``vec_id`` and ``label``.  Anchors are
    taken in chunks of ``chunk``, about 16 MB, each with one pass over all rows.
    """
    rows = whole_numbers(vectors, scale, F.col("label") if label is None else label)
    width = rows.agg(F.max(F.size("units"))).first()[0] or 1
    filled = F.concat("units", F.array_repeat(F.lit(0), F.lit(width) - F.size("units")))
    rows = keep(rows.withColumn("units", filled), "whole-number-vectors")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "units")).alias("v")).select("vec_id", "v.*")
    # The chunk of an anchor depends on its id alone, so a task that runs again agrees.
    n_chunks = -(-anchors.count() // chunk) or 1
    anchors = keep(anchors.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(n_chunks))), "anchors")
    found = [chunk_negatives(rows, anchors.where(F.col("chunk") == k), width, count, least_percent) for k in range(n_chunks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result


def chunk_negatives(rows: DataFrame, anchors: DataFrame, width: int, count: int, least_percent: int) -> DataFrame:
    """Hard negatives of one chunk of anchors."""
    table = anchors.select("vec_id", "label", "units").toArrow().combine_chunks().sort_by("vec_id")
    queries = read_coded(table.to_batches()[0], width) if table.num_rows else coded(*(np.zeros(s, np.int64) for s in (0, 0, (0, 64))))
    schema = "anchor_id long, range long, vec_id long, score long"

    def search(low: np.ndarray, high: np.ndarray, same_label: bool) -> DataFrame:
        return rows.mapInArrow(meet_batches(queries, low, high, same_label, count, width), schema)

    n, far = len(queries.ids), np.iinfo(np.int64).max
    positives = keep(top(search(np.full((n, 1), -far), np.full((n, 1), far), True), ["anchor_id"], count), "positives")
    # At most ``count`` rows for each anchor of this chunk.
    known = positives.select("anchor_id", "rank", "score").toPandas()
    low, high = np.full((n, count), far), np.full((n, count), -far)
    at = np.searchsorted(queries.ids, known["anchor_id"]), known["rank"] - 1
    low[at], high[at] = -(-least_percent * known["score"] // 100), known["score"]
    negatives = top(search(low, high, False), ["anchor_id", "range"], count)
    return negatives.select(
        "anchor_id", (F.col("range") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    ).join(
        positives.select(
            "anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        ),
        ["anchor_id", "place"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
