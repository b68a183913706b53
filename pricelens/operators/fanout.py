"""Many views at once: reports for every row of a settings table in one job.

A settings row holds ``window_days``, ``region``, ``egg_type`` and ``market``
(null meaning no filter), like a saved dashboard selection.  Instead of
filtering the observations once per row, the observations are first reduced
to *cells*: one row per (region, egg type, market, week, age in days) with
the count, sum, mean, M2 and date range of their prices.  The cell table is
bounded by the dimension values and the calendar, not by the number of
observations, so fanning it out to every setting is cheap at any scale.

Matching a cell to the settings that include it is an equi-join: each cell is
expanded into its eight (region, egg type, market) wildcard patterns and
joined to the settings on the pattern and the set values.  The trailing
window is then a comparison of the cell's age with the setting's window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.dates import week_end
from pricelens.operators.selection import DIMENSIONS, anchor_of

SETTING_COLUMNS = ("window_days",) + DIMENSIONS
_DAY_MICROS = 86_400_000_000


def age_in_days(date: Column, anchor: Column) -> Column:
    """Smallest whole number of days ``k`` with ``date >= anchor - k days`` (null if undated).

    A row passes a window of ``w`` days exactly when its age is at most ``w``.
    """
    micros = F.timestamp_diff("MICROSECOND", date, anchor)
    return F.floor((micros + F.lit(_DAY_MICROS - 1)) / F.lit(_DAY_MICROS)).cast("long")


def observation_cells(obs: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Price statistics per (region, egg_type, market, week_end, age_days).

    Undated rows form cells with null week and age.  ``m2`` is the sum of
    squared deviations from the cell mean, so cells merge exactly into the
    deviation of any union of cells.
    """
    a = anchor if anchor is not None else anchor_of(obs)
    return (
        obs.select(*DIMENSIONS, "date", "price_vnd")
        .groupBy(*DIMENSIONS, week_end(F.col("date")).alias("week_end"),
                 age_in_days(F.col("date"), a).alias("age_days"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price_vnd").alias("s"),
            F.avg("price_vnd").alias("mean"),
            (F.var_pop("price_vnd") * F.count(F.lit(1))).alias("m2"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
    )


def _pattern(cols: dict[str, Column]) -> Column:
    bits = F.lit(0)
    for i, dim in enumerate(DIMENSIONS):
        bits = bits + F.when(cols[dim].isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    return bits


def match_cells(cells: DataFrame, settings: DataFrame, key: str) -> DataFrame:
    """Pairs (setting ``key``, cell) where the cell's rows belong to the setting's view.

    ``settings`` has ``key`` and the four setting columns.  The output keeps the
    cell columns and the setting's ``sel_region`` (for region scoping).
    """
    sel = settings.select(
        F.col(key), F.col("window_days").alias("sel_window"),
        *[F.col(d).alias(f"sel_{d}") for d in DIMENSIONS],
    )
    sel = sel.withColumn("sel_p", _pattern({d: F.col(f"sel_{d}") for d in DIMENSIONS}))
    # Only the wildcard patterns some setting uses are generated (at most eight numbers).
    used = sorted(r[0] for r in sel.select("sel_p").distinct().collect())
    patterns = []
    for p in used:
        patterns.append(F.struct(
            F.lit(p).alias("p"),
            *[(F.col(d) if p & (1 << i) else F.lit(None).cast("string")).alias(f"k_{d}")
              for i, d in enumerate(DIMENSIONS)],
        ))
    if not patterns:
        patterns.append(F.struct(F.lit(-1).alias("p"),
                                 *[F.lit(None).cast("string").alias(f"k_{d}") for d in DIMENSIONS]))
    expanded = cells.withColumn("_k", F.explode(F.array(*patterns))).select("*", "_k.*").drop("_k")
    cond = [expanded["p"] == sel["sel_p"]]
    cond += [expanded[f"k_{d}"].eqNullSafe(sel[f"sel_{d}"]) for d in DIMENSIONS]
    joined = expanded.join(sel, cond, "inner")
    in_window = (
        F.col("sel_window").isNull() | F.col("age_days").isNull() | (F.col("age_days") <= F.col("sel_window"))
    )
    keep = [key, *DIMENSIONS, "week_end", "age_days", "n", "s", "mean", "m2", "min_date", "max_date",
            "sel_region"]
    return joined.where(in_window).select(*keep)


def merged_summary(matched: DataFrame, key: str) -> DataFrame:
    """Per setting: first/last date, has_rows, mean, sample deviation and row count.

    Deviation merges cells exactly: M2 = sum(m2_i) + sum(n_i * (mean_i - mean)^2).
    The per-setting totals are one row per setting; Spark broadcasts them when they are small.
    """
    totals = matched.groupBy(key).agg(
        F.sum("n").alias("_n"), F.sum("s").alias("_s"),
    ).withColumn("_mean", F.col("_s") / F.col("_n"))
    merged = matched.join(totals, key).groupBy(key).agg(
        F.to_date(F.min("min_date")).alias("first_date"),
        F.to_date(F.max("max_date")).alias("last_date"),
        F.first("_mean").alias("avg_price"),
        F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("_mean")) ** 2).alias("_m2"),
        F.first("_n").alias("n_rows"),
    )
    return merged.select(
        key, "first_date", "last_date", (F.col("n_rows") > 0).alias("has_rows"), "avg_price",
        F.when(F.col("n_rows") >= 2, F.sqrt(F.col("_m2") / (F.col("n_rows") - 1))).alias("std_price"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def merged_region_means(matched: DataFrame, key: str) -> DataFrame:
    means = (
        matched.where(F.col("region").isNotNull())
        .groupBy(key, "region").agg((F.sum("s") / F.sum("n")).alias("avg_price"))
    )
    return means.withColumn("avg_price_rounded", F.bround("avg_price", 0))


def merged_weekly_means(matched: DataFrame, key: str) -> DataFrame:
    return (
        matched.where(F.col("region").isNotNull() & F.col("week_end").isNotNull())
        .groupBy(key, "region", "week_end").agg((F.sum("s") / F.sum("n")).alias("avg_price"))
    )
