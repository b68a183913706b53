"""Load the raw price tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class PriceTables:
    """The three inputs: sheet deliveries, their lines, and saved dashboard selections."""

    sheets: DataFrame
    lines: DataFrame
    selections: DataFrame


def load_price_tables(spark: SparkSession, tables_dir: str) -> PriceTables:
    """Read ``price_sheets``, ``price_lines`` and ``saved_selections`` Parquet tables under a folder."""
    base = tables_dir.rstrip("/")
    return PriceTables(
        sheets=spark.read.parquet(f"{base}/price_sheets.parquet"),
        lines=spark.read.parquet(f"{base}/price_lines.parquet"),
        selections=spark.read.parquet(f"{base}/saved_selections.parquet"),
    )
