"""Recompute and publish every precomputed dashboard table for all saved selections.

Each table has one fixed place under the dashboard's folder.  A run replaces it as a
whole once the new content is complete, so readers never see a half-written table, and
a rerun after a stop writes the same content again.  The observation cells are
written once per run and shared by all seven tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.fanout import observation_cells
from pricelens.plans import storage
from pricelens.plans.selections import KEY, SelectionReports

TABLES = (
    "selection_summaries", "selection_region_means", "selection_region_extremes",
    "selection_weekly_series", "selection_direction_reports", "selection_volatility_reports",
    "selection_most_volatile_region",
)


def refresh_dashboard(spark: SparkSession, obs: DataFrame, selections: DataFrame,
                      base: str) -> DataFrame:
    """Replace the seven selection tables under the folder ``base`` and return per-selection row counts."""
    storage.publish(observation_cells(obs), f"{base}/_cells")
    cells = storage.read_current(spark, f"{base}/_cells")
    rep = SelectionReports(obs, selections, cells=cells)
    builders = {
        "selection_summaries": rep.summaries,
        "selection_region_means": rep.region_means,
        "selection_region_extremes": rep.region_extremes,
        "selection_weekly_series": rep.weekly_series,
        "selection_direction_reports": rep.direction_reports,
        "selection_volatility_reports": rep.volatility_reports,
        "selection_most_volatile_region": rep.most_volatile_region,
    }
    written = {}
    for name in TABLES:
        storage.publish(builders[name](), f"{base}/{name}")
        written[name] = storage.read_current(spark, f"{base}/{name}")

    def count_of(name: str, alias: str) -> DataFrame:
        return written[name].groupBy(KEY).agg(F.count(F.lit(1)).alias(alias))

    out = written["selection_summaries"].select(KEY, "has_rows")
    for name, alias in (("selection_region_means", "n_region_rows"), ("selection_weekly_series", "n_week_rows"),
                        ("selection_direction_reports", "n_direction_rows"),
                        ("selection_volatility_reports", "n_volatility_rows")):
        out = out.join(count_of(name, alias), KEY, "left").withColumn(alias, F.coalesce(F.col(alias), F.lit(0)))
    return out.select(KEY, "has_rows", "n_region_rows", "n_week_rows", "n_direction_rows", "n_volatility_rows")
