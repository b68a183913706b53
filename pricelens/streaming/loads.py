"""Cleaned deliveries, appended batch by batch, and the reports read from them.

Each batch adds one folder to each table:

* ``rows``: the priced rows of all its sheets, in the unit they were written in;
* ``rejected``: data lines that give no observation, with the reason;
* ``weeks``: sum and count of prices per sheet, region and week;
* ``quotes``: median price per sheet, market and egg type, for alerts;
* ``sheets``: one row per delivery, with its price counts and latest date.

Earlier batches are never read again to add one.  A re-delivered file's old rows stay in
place and stop counting, because readers keep only the sheets that are their file's
latest delivery; the price unit is decided from the counts of those sheets.

``sheets`` is written last: only batches whose ``sheets`` are complete are read, so a
batch that stopped halfway is simply loaded again.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import week_end
from pricelens.operators import selection
from pricelens.operators.cleaning import (
    OBSERVATION_COLUMNS, scale_choice, scale_counts, scaled_observations, staged_from_deliveries,
)
from pricelens.operators.trend import direction_from_weekly
from pricelens.operators.volatility import label_volatility, volatility_stats
from pricelens.plans.cleaning_job import quarantine
from pricelens.plans.selections import SelectionReports
from pricelens.plans.storage import complete_writes
from pricelens.sources.deliveries import current_sheets
from pricelens.streaming.alerts import market_quotes

LATE_ALLOWED_DAYS = 14


class Loads:
    """The tables of all complete batches under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.batches = complete_writes(spark, f"{root}/sheets")

    def has(self, key: str) -> bool:
        return any(name.startswith(f"{key}.") for name in self.batches)

    def table(self, name: str) -> DataFrame:
        if not self.batches:
            raise FileNotFoundError(f"nothing loaded under {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/{name}/{batch}" for batch in self.batches])

    def append(self, key: str, deliveries: DataFrame) -> Loads:
        """Clean a batch of deliveries, one row per line, and add it.  A batch whose key is there already is skipped.

        All lines of a sheet must come in one batch; lines that come twice count once.
        """
        if self.has(key):
            return self
        batch = f"{key}.{uuid.uuid4().hex[:8]}"
        lines = deliveries.repartition("sheet_id").dropDuplicates(["sheet_id", "line_no"])
        staged = staged_from_deliveries(lines).persist()
        rows = staged.where((F.col("status") == "ok") & F.col("selling_price_vnd").isNotNull())
        counts = scale_counts(rows.groupBy("sheet_id"))
        latest = rows.groupBy("sheet_id").agg(F.max("date").alias("max_date"))
        sheets = deliveries.select("sheet_id", "file_path", "received_at").distinct()
        tables = {
            "rows": rows.select(*[c for c in OBSERVATION_COLUMNS if c != "price_vnd"]),
            "rejected": quarantine(staged, F.lit(1.0)),
            "weeks": rows.groupBy("sheet_id", "region", week_end(F.col("date")).alias("week_end")).agg(
                F.sum("selling_price_vnd").alias("total"), F.count("selling_price_vnd").alias("n")),
            # One file, so that a stream that follows this table takes a batch whole.
            "quotes": market_quotes(rows, sheets).repartition(1),
            "sheets": sheets.join(counts, "sheet_id", "left").join(latest, "sheet_id", "left"),
        }
        for name, table in tables.items():
            table.write.parquet(f"{self.root}/{name}/{batch}")
        staged.unpersist()
        return Loads(self.spark, self.root)

    def current(self) -> DataFrame:
        return current_sheets(self.table("sheets")).select("sheet_id")

    @cached_property
    def factor(self) -> Column:
        """The table-wide price factor, from the price counts of the sheets that count now."""
        counts = self.table("sheets").join(self.current(), "sheet_id", "left_semi").agg(
            F.sum("n_prices").alias("n_prices"), F.sum("n_below").alias("n_below"), F.max("lo").alias("lo"), F.min("hi").alias("hi"))
        return F.lit(scale_choice(counts).first()["factor"]).cast("double")

    def observations(self) -> DataFrame:
        return scaled_observations(self.table("rows").join(self.current(), "sheet_id", "left_semi"), self.factor)

    def quarantine(self) -> DataFrame:
        return self.table("rejected").join(self.current(), "sheet_id", "left_semi")

    def _mean_prices(self, *keys: str) -> DataFrame:
        weeks = self.table("weeks").join(self.current(), "sheet_id", "left_semi").dropna(subset=list(keys))
        return weeks.groupBy(*keys).agg((F.sum("total") / F.sum("n") * self.factor).alias("avg_price"))

    def weekly_means(self) -> DataFrame:
        return self._mean_prices("region", "week_end")

    def region_means(self) -> DataFrame:
        return self._mean_prices("region").withColumn("avg_price_rounded", F.bround("avg_price", 0))

    def direction_report(self) -> DataFrame:
        return direction_from_weekly(self.weekly_means())

    def volatility_report(self) -> DataFrame:
        return label_volatility(volatility_stats(self.weekly_means())).select(
            "region", "std_price", "mean_price", "n_weeks", "volatility_level")

    def filter_options(self) -> DataFrame:
        return selection.dashboard_filter_options(self.observations())

    def selection_direction_reports(self, selections: DataFrame) -> DataFrame:
        return SelectionReports(self.observations(), selections).direction_reports()

    def late_lines(self, allowed_days: int = LATE_ALLOWED_DAYS) -> DataFrame:
        return late_lines(self.table("sheets"), self.observations(), allowed_days)


def watermarks(arrivals: DataFrame, allowed_days: int) -> DataFrame:
    """``sheet_id, received_at, watermark``: the latest date of all earlier deliveries, less the allowance.

    ``arrivals`` has every delivery with its ``max_date``, replaced ones too.
    The running maximum is taken over days first, then within each day.
    """
    day = F.to_date("received_at")
    days = arrivals.groupBy(day.alias("day")).agg(F.max("max_date").alias("latest"))
    before = days.select("day", F.max("latest").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    same_day = Window.partitionBy("day").orderBy("received_at", "sheet_id").rowsBetween(Window.unboundedPreceding, -1)
    marked = arrivals.withColumn("day", day).withColumn("so_far", F.max("max_date").over(same_day)).join(before, "day")
    allowance = F.make_dt_interval(days=F.lit(allowed_days))
    return marked.select("sheet_id", "received_at", (F.greatest("so_far", "before") - allowance).alias("watermark"))


def late_lines(arrivals: DataFrame, obs: DataFrame, allowed_days: int = LATE_ALLOWED_DAYS) -> DataFrame:
    """Observations dated before their delivery's watermark: what a stream with this allowance would drop."""
    return obs.join(watermarks(arrivals, allowed_days), "sheet_id").where(F.col("date") < F.col("watermark")).select(
        "sheet_id", "line_no", "date", "watermark", "received_at")
