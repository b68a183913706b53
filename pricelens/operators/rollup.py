"""Daily price distributions that merge into monthly ones for markets, regions and the country.

Each region, market, egg type and day keeps a quantile sketch of its prices.  Sketches
merge, so every level and month is built from them without reading prices again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketch size; ranks are then off by less than 0.7% of the rows.
SKETCH_SIZE = 400
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
ALL = "(All)"


def daily_price_sketches(conformed: DataFrame) -> DataFrame:
    """``region, market, egg_type, day, n_rows, prices``: one mergeable summary per group and day."""
    priced = conformed.where(F.col("date").isNotNull() & F.col("region").isNotNull() & (F.col("price_vnd") > 0))
    return priced.groupBy("region", "market", "egg_type", F.to_date("date").alias("day")).agg(
        F.count("price_vnd").alias("n_rows"), F.kll_sketch_agg_double("price_vnd", F.lit(SKETCH_SIZE)).alias("prices"))


def price_quantile_rollup(daily: DataFrame) -> DataFrame:
    """Low, middle and high prices per month for every market, region and the country, by egg type.

    Regions are built from market months and the country from regions, so
    each level merges the few rows of the one below.
    """
    month = F.trunc("day", "month").alias("month")
    merged = [F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("prices", F.lit(SKETCH_SIZE)).alias("prices")]
    markets = daily.groupBy("region", "market", "egg_type", month).agg(*merged)
    regions = markets.groupBy("region", "egg_type", "month").agg(*merged)
    country = regions.groupBy("egg_type", "month").agg(*merged)
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(share)).alias(name) for name, share in SHARES.items()]

    def level(name: str, rows: DataFrame) -> DataFrame:
        split = [F.col(c) if c in rows.columns else F.lit(ALL).alias(c) for c in ("region", "market")]
        return rows.select(F.lit(name).alias("level"), *split, "egg_type", "month", "n_rows", *quantiles)

    named = markets.where(F.col("market").isNotNull())
    return level("market", named).unionAll(level("region", regions)).unionAll(level("country", country))
