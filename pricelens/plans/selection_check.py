"""Flag saved selections whose filter values match no observed value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.selection import DIMENSIONS


def saved_selection_check(selections: DataFrame, options: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per selection: whether each set filter value is an observed value (exact text), and has_rows.

    ``options`` has one row per (dimension, distinct value), a table bounded by
    the dimension domains, joined once per dimension.
    """
    out = selections.select("selection_id", *DIMENSIONS)
    for dim in DIMENSIONS:
        known = options.where(F.col("dimension") == dim).select(
            F.col("value").alias(f"_{dim}_value"), F.lit(True).alias(f"_{dim}_hit"))
        out = out.join(known, out[dim] == known[f"_{dim}_value"], "left")
        out = out.withColumn(
            f"{dim}_known",
            F.when(F.col(dim).isNotNull(), F.coalesce(F.col(f"_{dim}_hit"), F.lit(False))),
        )
    out = out.join(summaries, "selection_id", "left")
    return out.select("selection_id", "region_known", "egg_type_known", "market_known",
                      F.coalesce("has_rows", F.lit(False)).alias("has_rows"))
