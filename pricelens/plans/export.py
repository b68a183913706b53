"""Export the observations in chronological order with a gap-free position.

A global position needs a global order, but not a single task: rows are
range-partitioned on (date, sheet_id, line_no) with undated rows last, sorted
within each partition, and tagged with ``monotonically_increasing_id``, whose
high bits are the partition index and low bits the position in the
partition.  The per-partition row counts (one small row per partition) give
each partition's offset, and the position is offset plus local position.
The tagged rows are checkpointed first, so the counts and the final rows see
the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.plans import storage

_LOCAL_BITS = 33


def sort_by_date(obs: DataFrame) -> DataFrame:
    """Observations in chronological order, undated rows last (a range-partitioned global sort)."""
    return obs.orderBy(F.col("date").asc_nulls_last(), F.col("sheet_id").asc(), F.col("line_no").asc())


def observations_by_date(obs: DataFrame) -> DataFrame:
    storage.workspace(obs.sparkSession)
    order = [F.col("date").asc_nulls_last(), F.col("sheet_id").asc(), F.col("line_no").asc()]
    cols = ["sheet_id", "line_no", "date", "region", "market", "egg_type", "price_vnd"]
    tagged = (
        obs.select(*cols)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_part",
        (F.sum("_c").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    out = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.select(
        "sheet_id", "line_no", (F.col("_off") + local + 1).cast("long").alias("seq"),
        "date", "region", "market", "egg_type", "price_vnd",
    )
