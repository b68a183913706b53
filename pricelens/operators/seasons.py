"""Seasons and margins: monthly figures for planning flocks, feed and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = 12


def seasonal_price_index(index: DataFrame) -> DataFrame:
    """``region, month, seasonal_index, n_years``: a calendar month's usual level, where the year's level is 100.

    Takes rows of the like-for-like index.  A year counts for a region only when all twelve
    months have data and belong to one series, as levels of different series can't be compared.
    """
    monthly = index.groupBy("region", F.year("week_end").alias("year"), F.month("week_end").alias("month")).agg(
        F.avg("price_index").alias("level"), F.min("base_week").alias("first_base"), F.max("base_week").alias("last_base"))
    # A year is one short row from here on.
    years = monthly.groupBy("region", "year").agg(
        F.collect_list(F.struct("month", "level")).alias("months"), F.avg("level").alias("year_level"),
        F.min("first_base").alias("first_base"), F.max("last_base").alias("last_base")
    ).where((F.size("months") == MONTHS) & (F.col("first_base") == F.col("last_base")))
    return years.select("region", "year_level", F.inline("months")).groupBy("region", "month").agg(
        (F.avg(F.col("level") / F.col("year_level")) * 100).alias("seasonal_index"), F.count("*").alias("n_years"))


def price_margin_report(conformed: DataFrame) -> DataFrame:
    """Per region, egg type and month: the margin over the buying price, and the eggs that pay for a kilo of feed.

    Each figure uses only the priced rows that have its other price.  Without any it is null.
    """
    sold = conformed.where(F.col("date").isNotNull() & F.col("region").isNotNull() & (F.col("price_vnd") > 0))
    bought, fed = F.col("buying_vnd") > 0, F.col("feed_vnd") > 0
    means = sold.groupBy("region", "egg_type", F.trunc("date", "month").alias("month")).agg(
        F.count_if(bought).alias("n_margin_rows"), F.count_if(fed).alias("n_feed_rows"),
        F.avg(F.when(bought, F.col("price_vnd"))).alias("price_bought"), F.avg(F.when(bought, F.col("buying_vnd"))).alias("buying"),
        F.avg(F.when(fed, F.col("price_vnd"))).alias("price_fed"), F.avg(F.when(fed, F.col("feed_vnd"))).alias("feed"))
    margin = F.col("price_bought") - F.col("buying")
    return means.select(
        "region", "egg_type", "month", "n_margin_rows", margin.alias("margin_vnd"),
        (margin / F.col("buying") * 100).alias("margin_pct"), "n_feed_rows",
        (F.col("feed") / F.col("price_fed")).alias("eggs_per_kg_feed"))
