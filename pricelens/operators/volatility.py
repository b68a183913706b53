"""Volatility of weekly price levels and the Stable / Moderate / Risky rating.

Thresholds are the 0.33 and 0.66 quantiles (linear interpolation) of the
regions' deviations, or their median with fewer than three regions.  Labels
are set on the whole baseline before the view is restricted to a region, so a
region filter never changes a label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.labels import volatility_label

Q_LOW = 0.33
Q_HIGH = 0.66
MIN_REGIONS_FOR_QUANTILES = 3


def volatility_stats(weekly: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sample deviation, mean and count of each series' weekly means."""
    return weekly.groupBy(*keys, "region").agg(
        F.stddev_samp("avg_price").alias("std_price"),
        F.avg("avg_price").alias("mean_price"),
        F.count(F.lit(1)).alias("n_weeks"),
    )


def _threshold_columns(std: str, w: Window):
    n = F.count(F.col(std)).over(w)
    med = F.percentile(F.col(std), 0.5).over(w)
    q1 = F.when(n >= MIN_REGIONS_FOR_QUANTILES, F.percentile(F.col(std), Q_LOW).over(w)).otherwise(med)
    q2 = F.when(n >= MIN_REGIONS_FOR_QUANTILES, F.percentile(F.col(std), Q_HIGH).over(w)).otherwise(med)
    return q1, q2, n


def volatility_thresholds(stats: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Cut points q1, q2 and the number of non-null deviations, per group of ``keys``.

    Input has one row per region (and group), so the exact percentile holds
    only that group's regions.
    """
    x = F.col("std_price")
    n = F.count(x)
    med = F.percentile(x, 0.5)
    grouped = stats.groupBy(*keys) if keys else stats.groupBy()
    return grouped.agg(
        F.when(n >= MIN_REGIONS_FOR_QUANTILES, F.percentile(x, Q_LOW)).otherwise(med).alias("q1"),
        F.when(n >= MIN_REGIONS_FOR_QUANTILES, F.percentile(x, Q_HIGH)).otherwise(med).alias("q2"),
        n.alias("n_regions"),
    )


def label_volatility(stats: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``volatility_level`` to per-region stats, thresholds taken within each group of ``keys``.

    The thresholds are window aggregates over the stats table (one row per
    region), so the fact scan behind the stats is planned once.
    """
    w = Window.partitionBy(*keys)
    q1, q2, _ = _threshold_columns("std_price", w)
    return stats.withColumn("volatility_level", volatility_label(F.col("std_price"), q1, q2))


def scope_to_regions(labelled: DataFrame, regions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep labelled rows whose region is present in ``regions`` (a semi-join, after labelling)."""
    return labelled.join(regions.select(*keys, "region").distinct(), [*keys, "region"], "left_semi")


def rank_volatility(report: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """1-based position by deviation descending (nulls last), then region ascending."""
    order = Window.partitionBy(*keys).orderBy(F.col("std_price").desc_nulls_last(), F.col("region").asc())
    return report.select(*keys, "region", "std_price", "volatility_level",
                         F.row_number().over(order).alias("vol_rank"))


def most_volatile_region(report: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The largest non-null deviation, ties to the smallest region name; no row when none."""
    valid = report.where(F.col("std_price").isNotNull())
    if not keys:
        return valid.orderBy(F.col("std_price").desc(), F.col("region").asc()).limit(1).select("region", "std_price")
    order = Window.partitionBy(*keys).orderBy(F.col("std_price").desc(), F.col("region").asc())
    return valid.withColumn("_rn", F.row_number().over(order)).where("_rn = 1").select(*keys, "region", "std_price")
