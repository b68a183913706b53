"""Weekly price series and the short-term direction signal.

Weeks run Monday to Sunday and are labelled by their Sunday; empty weeks are
absent.  The direction compares the mean of a series' two latest observed
weekly means with the mean of the two before them; the weeks need not be
consecutive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import week_end
from pricelens.functions.labels import direction_label, pct_change

RECENT_WEEKS = 2


def weekly_means(view: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean price per (keys, region, week_end) over rows with a date and a region."""
    dated = view.where(F.col("date").isNotNull() & F.col("region").isNotNull())
    return (
        dated.groupBy(*keys, "region", week_end(F.col("date")).alias("week_end"))
        .agg(F.avg("price_vnd").alias("avg_price"))
    )


def recent_vs_previous(weekly: DataFrame, keys: tuple[str, ...] = (), periods: int = RECENT_WEEKS) -> DataFrame:
    """Per series, mean of the ``periods`` latest weekly means and of the ``periods`` before.

    Both are null with fewer than ``2 * periods`` weeks.  The window is
    partitioned by series key and orders only that series' weeks.
    """
    series = Window.partitionBy(*keys, "region")
    ranked = weekly.withColumn(
        "_rn", F.row_number().over(series.orderBy(F.col("week_end").desc()))
    ).withColumn("_n", F.count(F.lit(1)).over(series))
    enough = F.col("_n") >= 2 * periods
    agg = ranked.groupBy(*keys, "region").agg(
        F.avg(F.when(enough & (F.col("_rn") > periods) & (F.col("_rn") <= 2 * periods), F.col("avg_price")))
        .alias("prev_avg"),
        F.avg(F.when(enough & (F.col("_rn") <= periods), F.col("avg_price"))).alias("last_avg"),
        F.first("_n").cast("long").alias("n_weeks"),
    )
    return agg


def with_pct_change(df: DataFrame, prev: str = "prev_avg", last: str = "last_avg",
                    out: str = "pct_change") -> DataFrame:
    """Add the percentage change from ``prev`` to ``last``; null when a side is null or ``prev`` is 0."""
    return df.withColumn(out, pct_change(F.col(prev), F.col(last)))


def with_direction(rvp: DataFrame) -> DataFrame:
    """Add the raw change, its label (set before rounding) and the change rounded to 0.1."""
    raw = pct_change(F.col("prev_avg"), F.col("last_avg"))
    return (
        rvp.withColumn("_pct", raw)
        .withColumn("direction", direction_label(F.col("_pct")))
        .withColumn("change_pct", F.bround(F.col("_pct"), 1))
        .drop("_pct")
    )


def direction_from_weekly(weekly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    return with_direction(recent_vs_previous(weekly, keys)).select(*keys, "region", "direction", "change_pct")
