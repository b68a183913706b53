"""Reports repeated for every value of a dimension or every time-window choice.

Per egg type and per market, the dimension simply becomes another grouping
key of the weekly means, so one aggregation serves all values.  Per window,
the four choices are a settings table fanned out over observation cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.fanout import match_cells, merged_region_means, merged_weekly_means, observation_cells
from pricelens.operators.trend import direction_from_weekly, weekly_means
from pricelens.operators.volatility import label_volatility, volatility_stats

WINDOW_CHOICES = (30, 60, 90, None)


def weekly_means_by(obs: DataFrame, dim: str) -> DataFrame:
    """Weekly means per (dim, region, week) over rows with a date, region and dim value."""
    return weekly_means(obs.where(F.col(dim).isNotNull()), keys=(dim,))


def direction_by(obs: DataFrame, dim: str) -> DataFrame:
    return direction_from_weekly(weekly_means_by(obs, dim), keys=(dim,))


def volatility_by(obs: DataFrame, dim: str) -> DataFrame:
    """Labels judged within each value of ``dim`` from all its regions."""
    stats = volatility_stats(weekly_means_by(obs, dim), keys=(dim,))
    return label_volatility(stats, keys=(dim,)).select(
        dim, "region", "std_price", "mean_price", "n_weeks", "volatility_level")


def window_settings(spark: SparkSession, windows=WINDOW_CHOICES) -> DataFrame:
    rows = [(i, w, None, None, None) for i, w in enumerate(windows)]
    return spark.createDataFrame(rows, "choice int, window_days int, region string, egg_type string, market string")


def _window_matched(obs: DataFrame, windows=WINDOW_CHOICES) -> tuple[DataFrame, DataFrame]:
    settings = window_settings(obs.sparkSession, windows)
    matched = match_cells(observation_cells(obs), settings, "choice")
    return matched, settings.select("choice", "window_days")


def direction_by_window(obs: DataFrame, windows=WINDOW_CHOICES) -> DataFrame:
    matched, settings = _window_matched(obs, windows)
    d = direction_from_weekly(merged_weekly_means(matched, "choice"), keys=("choice",))
    return d.join(F.broadcast(settings), "choice").select("window_days", "region", "direction", "change_pct")


def region_means_by_window(obs: DataFrame, windows=WINDOW_CHOICES) -> DataFrame:
    matched, settings = _window_matched(obs, windows)
    m = merged_region_means(matched, "choice")
    return m.join(F.broadcast(settings), "choice").select("window_days", "region", "avg_price", "avg_price_rounded")


def market_price_spread(obs: DataFrame) -> DataFrame:
    """Per region and week with two or more markets: lowest and highest market mean and their ratio."""
    per_market = weekly_means_by(obs, "market")
    spread = per_market.groupBy("region", "week_end").agg(
        F.count(F.lit(1)).alias("n_markets"),
        F.min("avg_price").alias("low_market_price"),
        F.max("avg_price").alias("high_market_price"),
        F.min_by("market", F.struct("avg_price", "market")).alias("low_market"),
        F.max_by("market", F.struct("avg_price", F.col("market"))).alias("high_market"),
    )
    return spread.where(F.col("n_markets") >= 2).withColumn(
        "high_low_ratio", F.try_divide(F.col("high_market_price"), F.col("low_market_price")))


def egg_type_premium(obs: DataFrame, base_type: str = "General egg prices") -> DataFrame:
    """Per region, month and egg type: mean price and its ratio to the region's ``base_type`` mean that month."""
    month = F.trunc(F.to_date("date"), "MM").alias("month")
    means = (
        obs.where(F.col("date").isNotNull() & F.col("region").isNotNull())
        .groupBy("region", month, "egg_type")
        .agg(F.avg("price_vnd").alias("avg_price"), F.count(F.lit(1)).alias("n_rows"))
    )
    base = means.where(F.col("egg_type") == F.lit(base_type)).select(
        "region", "month", F.col("avg_price").alias("base_price"))
    return means.join(base, ["region", "month"], "left").withColumn(
        "premium_ratio", F.try_divide(F.col("avg_price"), F.col("base_price")))
