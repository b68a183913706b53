"""What past direction reports said, replayed from when each delivery counted.

A delivery counts from the day it arrived until the day its file is delivered again.
Every day therefore only changes the weekly means of the weeks in that day's sheets,
and one pass over these changes gives the report of every day.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import week_end
from pricelens.operators.trend import RECENT_WEEKS, with_direction


def delivery_spans(sheets: DataFrame) -> DataFrame:
    """``sheet_id, first_day, end_day``: the days at whose end a delivery is its file's latest; no end for current ones."""
    order = Window.partitionBy("file_path").orderBy("received_at", "sheet_id")
    day = F.to_date("received_at")
    spans = sheets.select("sheet_id", day.alias("first_day"), F.lead(day).over(order).alias("end_day"))
    return spans.where(F.col("end_day").isNull() | (F.col("end_day") > F.col("first_day")))


def weekly_changes(priced: DataFrame, spans: DataFrame) -> DataFrame:
    """``region, day, week_end, avg_price``: each weekly mean from the day it changes; null once no row is left.

    ``priced`` has ``sheet_id, date, region, price`` of all deliveries.  Prices
    are added up as decimals, so what a replaced delivery brought goes without a trace.
    """
    dated = priced.where(F.col("date").isNotNull() & F.col("region").isNotNull())
    by_sheet = dated.groupBy("sheet_id", "region", week_end(F.col("date")).alias("week_end")).agg(
        F.sum(F.col("price").cast("decimal(28,6)")).alias("total"), F.count("price").alias("n"))
    events = by_sheet.join(spans, "sheet_id").select("region", "week_end", F.inline(F.array(
        F.struct(F.col("first_day").alias("day"), F.col("total"), F.col("n")),
        F.struct(F.col("end_day").alias("day"), (-F.col("total")).alias("total"), (-F.col("n")).alias("n")))))
    daily = events.where(F.col("day").isNotNull()).groupBy("region", "week_end", "day").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    so_far = Window.partitionBy("region", "week_end").orderBy("day")
    total, n = F.sum("total").over(so_far), F.sum("n").over(so_far)
    return daily.select("region", "day", "week_end", F.when(n > 0, total.cast("double") / n).alias("avg_price"))


def replay(changes: pd.DataFrame) -> Iterator[tuple]:
    """For one region, each day of change with the means of its latest weeks and of the weeks before, as then known."""
    means: dict = {}
    for day, changed in changes.sort_values("day").groupby("day"):
        for week, mean in zip(changed["week_end"], changed["avg_price"]):
            means[week] = mean
            if pd.isna(mean):
                del means[week]
        latest = [means[week] for week in sorted(means)[-2 * RECENT_WEEKS:]]
        enough = len(latest) == 2 * RECENT_WEEKS
        yield (day, bool(means), *(
            (sum(half) / RECENT_WEEKS if enough else None) for half in (latest[:RECENT_WEEKS], latest[RECENT_WEEKS:])))


def published_direction_changes(priced: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per day and region whose direction label differs from the day before with deliveries.

    A region's changes are replayed in one task; there are at most as many as days times weeks.
    """
    def report(changes: pd.DataFrame) -> pd.DataFrame:
        days = pd.DataFrame(replay(changes), columns=["published_on", "present", "prev_avg", "last_avg"])
        return days.assign(region=changes["region"].iloc[0])[["region", *days.columns]]

    states = weekly_changes(priced, delivery_spans(sheets)).groupBy("region").applyInPandas(
        report, "region string, published_on date, present boolean, prev_avg double, last_avg double")
    labelled = with_direction(states).withColumn("new_direction", F.when(F.col("present"), F.col("direction")))
    before = Window.partitionBy("region").orderBy("published_on")
    return (
        labelled.withColumn("old_direction", F.lag("new_direction").over(before))
        .where(~F.col("old_direction").eqNullSafe(F.col("new_direction")))
        .select("published_on", "region", "old_direction", "new_direction", "change_pct")
    )
