"""End-to-end dashboard reports for one :class:`Selection` over the observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.selection import ALL, Selection, anchor_of, baseline_scope, filter_observations
from pricelens.operators.trend import direction_from_weekly, recent_vs_previous, weekly_means
from pricelens.operators.volatility import (
    label_volatility, most_volatile_region, rank_volatility, volatility_stats, volatility_thresholds,
)
from pricelens.operators import summary

REPORT_COLUMNS = ("region", "std_price", "mean_price", "n_weeks", "volatility_level")


def _anchor(obs: DataFrame, sel: Selection, anchor: Column | None) -> Column | None:
    if sel.window_days is None:
        return None
    return anchor if anchor is not None else anchor_of(obs)


def view(obs: DataFrame, sel: Selection = ALL, anchor: Column | None = None) -> DataFrame:
    return filter_observations(obs, sel, _anchor(obs, sel, anchor))


def date_coverage(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return summary.date_coverage(view(obs, sel))


def price_summary(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return summary.price_summary(view(obs, sel))


def region_means(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return summary.region_means(view(obs, sel))


def region_extremes(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return summary.region_extremes(region_means(obs, sel))


def weekly_report(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return weekly_means(view(obs, sel))


def recent_vs_previous_report(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return recent_vs_previous(weekly_means(view(obs, sel)))


def direction_report(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    """Direction and change to one decimal per region with a dated row in the view."""
    return direction_from_weekly(weekly_means(view(obs, sel)))


def baseline_stats(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    a = _anchor(obs, sel, None)
    return volatility_stats(weekly_means(baseline_scope(obs, sel, a)))


def baseline_thresholds(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return volatility_thresholds(baseline_stats(obs, sel))


def baseline_volatility_levels(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return label_volatility(baseline_stats(obs, sel)).select(*REPORT_COLUMNS)


def volatility_report(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    """Labels judged on the baseline of all regions, then restricted to the regions in scope.

    Without a region filter every baseline region is in the view, so the
    restriction is a no-op; with one it is a plain filter after labelling.
    """
    labelled = baseline_volatility_levels(obs, sel)
    if sel.region is not None:
        labelled = labelled.where(F.col("region") == F.lit(sel.region))
    return labelled


def rank_volatility_report(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return rank_volatility(volatility_report(obs, sel))


def most_volatile_region_report(obs: DataFrame, sel: Selection = ALL) -> DataFrame:
    return most_volatile_region(volatility_report(obs, sel))
