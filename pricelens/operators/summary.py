"""Headline figures and the regional price comparison of a view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_coverage(view: DataFrame) -> DataFrame:
    """First and last calendar date of the view and whether it has rows. Always one row."""
    return view.agg(
        F.to_date(F.min("date")).alias("first_date"),
        F.to_date(F.max("date")).alias("last_date"),
        (F.count(F.lit(1)) > 0).alias("has_rows"),
    )


def price_summary(view: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and count of row prices. Always one row."""
    return view.agg(
        F.avg("price_vnd").alias("avg_price"),
        F.stddev_samp("price_vnd").alias("std_price"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def region_means(view: DataFrame) -> DataFrame:
    """Mean price per non-null region, with a copy rounded half to even."""
    means = view.where(F.col("region").isNotNull()).groupBy("region").agg(F.avg("price_vnd").alias("avg_price"))
    return means.select("region", "avg_price", F.bround("avg_price", 0).alias("avg_price_rounded"))


def region_extremes(means: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Highest and lowest priced region; no row with fewer than two regions.

    In the order avg_price descending, region ascending, the top is the first
    row and the low the last.  Written as min_by/max_by aggregates, so no sort.
    """
    order = F.struct(-F.col("avg_price"), F.col("region"))
    grouped = means.groupBy(*keys) if keys else means.groupBy()
    ext = grouped.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(F.struct("region", "avg_price"), order).alias("_top"),
        F.max_by(F.struct("region", "avg_price"), order).alias("_low"),
    )
    return ext.where(F.col("_n") >= 2).select(
        *keys,
        F.col("_top.region").alias("top_region"), F.col("_top.avg_price").alias("top_price"),
        F.col("_low.region").alias("low_region"), F.col("_low.avg_price").alias("low_price"),
    )
