"""Precomputed dashboard tables for every saved selection.

All seven tables come from one reduction of the observations to cells (see
:mod:`pricelens.operators.fanout`), matched to the *distinct* selection
settings by an equi-join, so selections with the same settings share one
computation and get identical rows.  Volatility is judged on the baseline of
each distinct (window, egg type, market) combination, shared by selections
that differ only in region, so their labels agree exactly.  Results are
mapped back to selection ids with a join against the small selections table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.fanout import (
    match_cells, merged_region_means, merged_summary, merged_weekly_means, observation_cells,
)
from pricelens.operators.summary import region_extremes
from pricelens.operators.trend import direction_from_weekly
from pricelens.operators.volatility import label_volatility, most_volatile_region, volatility_stats

KEY = "selection_id"
_SETTING = "_setting"
_BASELINE = "_baseline"


def _settings_key(*cols: str) -> Column:
    """A text key naming the settings (JSON of the columns; null settings are left out)."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


class SelectionReports:
    """Lazy per-selection reports over one observations table and one selections table."""

    def __init__(self, obs: DataFrame, selections: DataFrame, cells: DataFrame | None = None):
        sel = selections.select(KEY, "window_days", "region", "egg_type", "market")
        self.selections = sel.withColumn(_SETTING, _settings_key("window_days", "region", "egg_type", "market")) \
            .withColumn(_BASELINE, _settings_key("window_days", "egg_type", "market"))
        self.cells = cells if cells is not None else observation_cells(obs)
        settings = self.selections.select(_SETTING, "window_days", "region", "egg_type", "market").distinct()
        self.matched = match_cells(self.cells, settings, _SETTING)

    def _to_ids(self, df: DataFrame, key: str = _SETTING) -> DataFrame:
        ids = self.selections.select(KEY, key)
        return ids.join(df, key).drop(key)

    def summaries(self) -> DataFrame:
        s = merged_summary(self.matched, _SETTING)
        out = self.selections.select(KEY, _SETTING).join(s, _SETTING, "left")
        return out.select(
            KEY, "first_date", "last_date",
            F.coalesce("has_rows", F.lit(False)).alias("has_rows"),
            "avg_price", "std_price",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        )

    def region_means(self) -> DataFrame:
        return self._to_ids(merged_region_means(self.matched, _SETTING)).select(
            KEY, "region", "avg_price", "avg_price_rounded")

    def region_extremes(self) -> DataFrame:
        ext = region_extremes(merged_region_means(self.matched, _SETTING), keys=(_SETTING,))
        return self._to_ids(ext).select(KEY, "top_region", "top_price", "low_region", "low_price")

    def weekly_series(self) -> DataFrame:
        return self._to_ids(merged_weekly_means(self.matched, _SETTING)).select(
            KEY, "region", "week_end", "avg_price")

    def direction_reports(self) -> DataFrame:
        d = direction_from_weekly(merged_weekly_means(self.matched, _SETTING), keys=(_SETTING,))
        return self._to_ids(d).select(KEY, "region", "direction", "change_pct")

    def _baseline_levels(self) -> DataFrame:
        base = self.selections.select(
            _BASELINE, "window_days", F.lit(None).cast("string").alias("region"), "egg_type", "market").distinct()
        matched = match_cells(self.cells, base, _BASELINE)
        stats = volatility_stats(merged_weekly_means(matched, _BASELINE), keys=(_BASELINE,))
        return label_volatility(stats, keys=(_BASELINE,))

    def volatility_reports(self) -> DataFrame:
        chosen = self.selections.select(KEY, _BASELINE, F.col("region").alias("_sel_region"))
        scoped = chosen.join(self._baseline_levels(), _BASELINE).where(
            F.col("_sel_region").isNull() | (F.col("region") == F.col("_sel_region"))
        )
        return scoped.select(KEY, "region", "std_price", "mean_price", "n_weeks", "volatility_level")

    def most_volatile_region(self) -> DataFrame:
        return most_volatile_region(self.volatility_reports(), keys=(KEY,))
