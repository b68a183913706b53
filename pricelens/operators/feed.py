"""The feed price known at each sale: an as-of join of sales with their region's daily quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_quotes(rows: DataFrame) -> DataFrame:
    """``region, day, quoted_on, feed_vnd``: for each day with a row, the latest quote up to then.

    A day's quote is the median feed price of its rows.  There is one row per
    region and day, so the carrying forward never sees single sales.
    """
    quoted = F.when(F.col("feed_vnd") > 0, F.col("feed_vnd"))
    daily = rows.groupBy("region", "day").agg(F.median(quoted).alias("quote"))
    so_far = Window.partitionBy("region").orderBy("day")
    latest = F.last(F.when(F.col("quote").isNotNull(), F.struct("day", "quote")), ignorenulls=True).over(so_far)
    return daily.select("region", "day", latest.alias("latest")).select(
        "region", "day", F.col("latest.day").alias("quoted_on"), F.col("latest.quote").alias("feed_vnd"))


def feed_cost_at_sale(conformed: DataFrame) -> DataFrame:
    """One row per priced sale with the latest feed quote of its region, however old.

    Sales before their region's first quote stay, with nulls.
    """
    rows = conformed.where(F.col("date").isNotNull() & F.col("region").isNotNull()).withColumn("day", F.to_date("date"))
    sales = rows.where(F.col("price_vnd") > 0).select("sheet_id", "line_no", "region", "day", "price_vnd")
    return sales.join(known_quotes(rows), ["region", "day"], "left").select(
        "sheet_id", "line_no", "quoted_on", "feed_vnd", (F.col("feed_vnd") / F.col("price_vnd")).alias("eggs_per_kg_feed"))
