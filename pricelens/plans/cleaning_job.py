"""The cleaning job: raw sheet lines in; observations, quarantine and load report out.

Stages:

1. ``staged``: every non-blank line of every current sheet with its fate and
   parsed values.  This is the only step that touches the raw lines; it
   shuffles them once by ``sheet_id``.  It is written to the job folder, which
   also cuts the lineage for the steps that follow.
2. ``decision``: one row, the table-wide price-scale decision, from a single
   aggregate over the staged prices.
3. ``observations``, ``quarantine`` and ``load_report`` are projections and a
   per-sheet aggregate of the staged table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.cleaning import (
    HEADER_TOKENS, scale_decision_stats, scaled_observations, staged_from_deliveries, staged_lines,
)
from pricelens.plans import storage
from pricelens.sources.csv_sheets import csv_sheet_records


@dataclass(frozen=True)
class CleaningOutputs:
    """Folders of the tables written by one run of the cleaning job."""

    run_dir: str

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return storage.read_current(spark, self.path(name))


def quarantine(staged: DataFrame, factor, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of current sheets that give no observation, with the first reason that applies."""
    data = staged.where(F.col("status") != "header")
    no_price = (F.col("status") == "ok") & (F.col("selling_price_vnd") * factor).isNull()
    reason = (
        F.when(F.col("status") == "overlong_sheet", F.lit("overlong_sheet"))
        .when(F.col("status") == "embedded_header", F.lit("embedded_header"))
        .when(no_price, F.lit("no_price"))
    )
    return (
        data.withColumn("reason", reason).where(F.col("reason").isNotNull())
        .select("sheet_id", "line_no", "reason", "raw_price", "cells", *keep)
    )


def load_report(staged: DataFrame, factor) -> DataFrame:
    """One row per current sheet: width, data lines, rejection, header drop, observations, date format."""
    ok = F.col("status") == "ok"
    priced = ok & (F.col("selling_price_vnd") * factor).isNotNull()
    return staged.groupBy("sheet_id").agg(
        F.first("file_path").alias("file_path"),
        F.max("width").cast("int").alias("width"),
        F.count(F.when(F.col("status") != "header", 1)).alias("n_data_lines"),
        F.coalesce(F.max(F.col("overlong_sheet")), F.lit(False)).alias("rejected"),
        F.coalesce(F.max(F.col("status") == "embedded_header"), F.lit(False)).alias("header_dropped"),
        F.count(F.when(priced, 1)).alias("n_observations"),
        F.count(F.when(priced & F.col("date").isNull(), 1)).alias("n_undated"),
        F.max(F.when(ok, F.col("date_format"))).alias("date_format"),
    )


def run_cleaning_job(spark: SparkSession, sheets: DataFrame, lines: DataFrame,
                     run_dir: str | None = None, tokens: tuple[str, ...] = HEADER_TOKENS) -> CleaningOutputs:
    """Run the cleaning job and publish its tables under ``run_dir`` (a fresh folder by default)."""
    return _publish(spark, staged_lines(sheets, lines, tokens), run_dir)


def clean_csv_folder(spark: SparkSession, folder: str, run_dir: str | None = None) -> CleaningOutputs:
    """The cleaning job for a folder of CSV files, each one sheet; ``sheet_id`` is the file's path in the folder.

    Files with a line longer than their header give no observations; the load
    report has them as ``rejected``.
    """
    records = csv_sheet_records(spark, folder)
    unread = F.lit(None).cast("timestamp_ntz").alias("received_at")
    return _publish(spark, staged_from_deliveries(records.select("*", F.col("file_path").alias("sheet_id"), unread)), run_dir)


def load_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """From a folder of price CSV files to observations, keyed by ``file_path`` and ``line_no``."""
    return clean_csv_folder(spark, folder).read(spark, "observations").withColumnRenamed("sheet_id", "file_path")


def _publish(spark: SparkSession, lines: DataFrame, run_dir: str | None) -> CleaningOutputs:
    out = CleaningOutputs(run_dir or storage.new_run_dir(spark, "clean"))
    storage.publish(lines, out.path("staged"))
    staged = out.read(spark, "staged")
    typed = staged.where(F.col("status") == "ok")
    storage.publish(scale_decision_stats(typed), out.path("decision"))
    factor = out.read(spark, "decision").select("factor").scalar()
    storage.publish(scaled_observations(typed, factor), out.path("observations"))
    storage.publish(quarantine(staged, factor), out.path("quarantine"))
    storage.publish(load_report(staged, factor), out.path("load_report"))
    return out
