"""Exact order statistics of a large column without gathering it in one task.

Spark's exact ``percentile``/``median`` aggregates hold every distinct value
of a group in one buffer, and the approximate ones can miss the middle of a
two-unit (VND and thousands of VND) price mix.  ``value_at_rank`` finds the
k-th smallest value by histogram refinement over the table of distinct values
with their counts, which is made in one pass: each round counts the values of
the current range in a fixed number of buckets (a small grouped aggregate),
keeps the bucket that holds rank k, and narrows the range to that bucket's
actual min and max.  Buckets are laid out on ``sign(x) * log1p(|x|)`` so that
the first rounds cope with values spanning many orders of magnitude; later
rounds split the narrowed range linearly.  A round returns at most ``buckets``
rows to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pricelens.session import workspace

BUCKETS = 1024


def _log_scale(x: Column) -> Column:
    return F.signum(x) * F.log1p(F.abs(x))


def _log_value(x: float) -> float:
    return math.copysign(math.log1p(abs(x)), x)


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """``x, n``: how often each non-null value of ``col`` occurs, in a written table, so its rows are read once."""
    workspace(df.sparkSession)
    return df.select(F.col(col).alias("x")).where("x is not null").groupBy("x").agg(F.count("*").alias("n")).checkpoint()


def value_at_rank(df: DataFrame, col: str, rank: int, buckets: int = BUCKETS) -> float:
    """The ``rank``-th smallest (0-based) non-null value of ``col``. Raises if out of range."""
    return counted_value_at(value_counts(df, col), rank, buckets)


def counted_value_at(counts: DataFrame, rank: int, buckets: int = BUCKETS) -> float:
    """The same from a table of :func:`value_counts`."""
    stats = counts.agg(F.sum("n").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if rank < 0 or rank >= (stats["n"] or 0):
        raise ValueError(f"rank {rank} outside 0..{(stats['n'] or 0) - 1}")
    lo, hi, r = stats["lo"], stats["hi"], rank
    linear = False
    # The least and the greatest value fall into different buckets, so every round narrows the range.
    while lo != hi:
        v = F.col("x")
        flo, fhi = _log_value(lo), _log_value(hi)
        if flo == fhi or (linear and math.isfinite(hi - lo)):
            pos = (v - F.lit(lo)) / F.lit(hi - lo)
        else:
            pos = (_log_scale(v) - F.lit(flo)) / F.lit(fhi - flo)
        bucket = F.least(F.floor(pos * buckets), F.lit(buckets - 1)).cast("int")
        hist = (
            counts.where((v >= F.lit(lo)) & (v <= F.lit(hi)))
            .groupBy(bucket.alias("b"))
            .agg(F.sum("n").alias("c"), F.count("*").alias("values"), F.min("x").alias("bmin"), F.max("x").alias("bmax"))
            .orderBy("b")
            .collect()
        )
        row, r = holding(hist, "c", r)
        linear = row["bmin"] == lo and row["bmax"] == hi
        lo, hi = row["bmin"], row["bmax"]
        if row["values"] <= buckets:
            few = counts.where((v >= F.lit(lo)) & (v <= F.lit(hi))).orderBy("x").collect()
            return holding(few, "n", r)[0]["x"]
    return lo


def holding(rows: list[Row], size: str, rank: int) -> tuple[Row, int]:
    """The row that holds ``rank`` when each stands for ``size`` places, and the rank within it."""
    for row in rows:
        if rank < row[size]:
            return row, rank
        rank -= row[size]
    raise ValueError("rank beyond the last row")


def exact_median(df: DataFrame, col: str) -> tuple[int, float | None]:
    """(count, median) of the non-null values; the median of an even count is the mean of the middle two."""
    counts = value_counts(df, col)
    n = counts.agg(F.sum("n")).first()[0] or 0
    if n == 0:
        return 0, None
    a = counted_value_at(counts, (n - 1) // 2)
    b = a if n % 2 == 1 else counted_value_at(counts, n // 2)
    return n, (a + b) / 2


def grouped_exact_median(df: DataFrame, key: str, col: str) -> DataFrame:
    """``key, n, median``: exact median of ``col`` per ``key`` (mean of the two middle values for even counts).

    Equal values are counted before groups are put together, so a group costs
    as much as it has different values, however many rows it holds.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count("*").alias("_n"))
    return counts.groupBy(key).agg(F.sum("_n").alias("n"), F.percentile(col, 0.5, F.col("_n")).alias("median"))
