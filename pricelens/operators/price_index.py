"""Weekly price index that compares like with like, and its lasting levels.

An item is a market and an egg type within a region.  Each week is linked to the
latest earlier week that shares items with it, and its index is the linked week's times
the geometric mean of the shared items' price ratios.  A change in which markets or egg
types report therefore moves nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import week_end
from pricelens.operators.cleaning import DEFAULT_EGG_TYPE

ITEM = ("region", "market", "egg_type")
START = 100.0


def item_prices(conformed: DataFrame) -> DataFrame:
    """Median price of every item and week.  The default egg type mixes kinds and is no item."""
    priced = conformed.where(
        F.col("date").isNotNull() & F.col("region").isNotNull() & F.col("market").isNotNull()
        & (F.col("price_vnd") > 0) & (F.col("egg_type") != DEFAULT_EGG_TYPE))
    return priced.groupBy(*ITEM, week_end(F.col("date")).alias("week_end")).agg(F.median("price_vnd").alias("price"))


def week_links(items: DataFrame) -> DataFrame:
    """``region, week_end, link_week, n_items, step``: each week's link and the logarithm of its price ratio.

    The latest earlier week with a shared item is the latest of the items' own
    last weeks, and exactly the items last seen then are shared.
    """
    own = Window.partitionBy(*ITEM).orderBy("week_end")
    seen = items.select(
        "region", "week_end", F.lag("week_end").over(own).alias("link_week"),
        (F.log("price") - F.log(F.lag("price").over(own))).alias("step"))
    shared = seen.groupBy("region", "week_end", "link_week").agg(
        F.count("step").alias("n_items"), F.avg("step").alias("step"))
    return shared.groupBy("region", "week_end").agg(
        F.max(F.struct("link_week", "n_items", "step")).alias("link")).select("region", "week_end", "link.*")


def _chained(weeks: Column) -> Column:
    """Add ``base_week`` and ``level``, the sum of steps since then, to a region's weeks in order."""
    def following(done: Column, week: Column) -> Column:
        linked = F.get(F.filter(done, lambda d: d["week_end"] == week["link_week"]), F.lit(0))
        return F.struct(
            week["week_end"].alias("week_end"), week["link_week"].alias("link_week"), week["n_items"].alias("n_items"),
            F.coalesce(linked["base_week"], week["week_end"]).alias("base_week"),
            F.coalesce(linked["level"] + week["step"], F.lit(0.0)).alias("level"))

    none = F.array().cast(
        "array<struct<week_end: date, link_week: date, n_items: bigint, base_week: date, level: double>>")
    return F.aggregate(weeks, none, lambda done, week: F.concat(done, F.array(following(done, week))))


def like_for_like_index(conformed: DataFrame) -> DataFrame:
    """One row per region and week with items; a week without a link starts a new series at 100.

    A region's weeks are chained in one row, as their number is bounded by the calendar.
    """
    links = week_links(item_prices(conformed))
    weeks = links.groupBy("region").agg(F.array_sort(F.collect_list(
        F.struct("week_end", "link_week", "n_items", "step"))).alias("weeks"))
    chained = weeks.select("region", F.explode(_chained(F.col("weeks"))).alias("w"))
    return chained.select(
        "region", "w.week_end", "w.base_week", "w.link_week", "w.n_items",
        (F.exp("w.level") * START).alias("price_index"))


BREAK_PENALTY = 0.05


def best_runs(y: np.ndarray, penalty: float) -> list[int]:
    """Starts of the successive runs that cost least: squared distances from each run's mean, and a penalty per run."""
    total, squares = np.append(0.0, np.cumsum(y)), np.append(0.0, np.cumsum(y * y))
    cost, start = np.zeros(len(y) + 1), np.zeros(len(y) + 1, int)
    for end in range(1, len(y) + 1):
        size = end - np.arange(end)
        within = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / size
        whole = cost[:end] + within + penalty
        start[end] = whole.argmin()
        cost[end] = whole[start[end]]
    starts, end = [], len(y)
    while end:
        end = start[end]
        starts.append(int(end))
    return starts[::-1]


def price_level_breaks(index: DataFrame, penalty: float = BREAK_PENALTY) -> DataFrame:
    """Cut each series of the index into runs of weeks at one level; weeks without data are ignored.

    Series are as long as the calendar at most, so each is cut in one task.
    """
    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week_end", ignore_index=True)
        # Taken from the first week's level, so sums of squares lose no digits.
        y = np.log(series["price_index"].to_numpy()) - np.log(series["price_index"].iloc[0])
        starts = best_runs(y, penalty)
        runs = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(y)])]
        weeks = series["week_end"]
        return pd.DataFrame({
            "region": series["region"].iloc[0], "base_week": series["base_week"].iloc[0],
            "start_week": [weeks.iloc[r.start] for r in runs], "end_week": [weeks.iloc[r.stop - 1] for r in runs],
            "n_weeks": [r.stop - r.start for r in runs],
            "level": [series["price_index"].iloc[0] * np.exp(y[r].mean()) for r in runs]})

    return index.select("region", "base_week", "week_end", "price_index").groupBy("region", "base_week").applyInPandas(
        cut, "region string, base_week date, start_week date, end_week date, n_weeks bigint, level double")
