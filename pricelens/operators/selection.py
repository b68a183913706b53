"""The user's view of the observations: trailing time window and exact dimension filters.

A :class:`Selection` holds the four dashboard settings; ``None`` means no
filter.  The window is anchored at the latest observation date of the whole
table (not today), its lower bound is inclusive and keeps the time of day, and
undated rows pass every window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("region", "egg_type", "market")
VIEW_COLUMNS = ("sheet_id", "line_no", "date", "market", "region", "egg_type", "price_vnd")


@dataclass(frozen=True)
class Selection:
    """Dashboard filter settings: trailing window in days, and exact region, egg type, market."""

    window_days: int | None = None
    region: str | None = None
    egg_type: str | None = None
    market: str | None = None

    def without_region(self) -> "Selection":
        return Selection(self.window_days, None, self.egg_type, self.market)


ALL = Selection()


def latest_date(obs: DataFrame) -> DataFrame:
    """One row: the latest observation date (with time of day), null when none is dated."""
    return obs.agg(F.max("date").alias("max_date"))


def anchor_of(obs: DataFrame) -> Column:
    """The window anchor as a scalar subquery over the unfiltered observations."""
    return latest_date(obs).scalar()


def in_window(date: Column, window_days: Column | int | None, anchor: Column) -> Column:
    """True when the row passes a trailing window of ``window_days`` days ending at ``anchor``.

    A null window or anchor keeps everything; an undated row always passes.
    """
    if window_days is None:
        return F.lit(True)
    days = window_days if isinstance(window_days, Column) else F.lit(int(window_days))
    start = anchor - F.make_dt_interval(days=days)
    return days.isNull() | anchor.isNull() | date.isNull() | (date >= start)


def dimension_filter(sel: Selection) -> Column:
    cond = F.lit(True)
    for dim in DIMENSIONS:
        value = getattr(sel, dim)
        if value is not None:
            cond = cond & (F.col(dim) == F.lit(value))
    return cond


def filter_observations(obs: DataFrame, sel: Selection = ALL, anchor: Column | None = None,
                        columns: tuple[str, ...] | None = VIEW_COLUMNS) -> DataFrame:
    """Observations under a trailing window and exact region, egg type and market filters.

    Inactive filters are left out of the plan; active dimension filters are
    literal equalities that reach the Parquet scan as pushed filters.
    """
    view = obs.where(dimension_filter(sel))
    if sel.window_days is not None:
        a = anchor if anchor is not None else anchor_of(obs)
        view = view.where(in_window(F.col("date"), sel.window_days, a))
    return view.select(*columns) if columns else view


def require_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every named column is non-null."""
    return df.dropna(subset=list(cols))


def baseline_scope(obs: DataFrame, sel: Selection = ALL, anchor: Column | None = None) -> DataFrame:
    """The peer group for volatility: dated rows with a region, under every filter except region."""
    return require_keys(filter_observations(obs, sel.without_region(), anchor), "date", "region")


def dashboard_filter_options(obs: DataFrame) -> DataFrame:
    """Distinct non-null values of region, egg type and market, as (dimension, value) rows."""
    stacked = obs.select(*DIMENSIONS).unpivot([], list(DIMENSIONS), "dimension", "value")
    return stacked.where(F.col("value").isNotNull()).distinct()


def trailing_window_counts(obs: DataFrame, windows: tuple[int | None, ...] = (30, 60, 90, None)) -> DataFrame:
    """Rows and dated rows kept by each window choice, in one pass over the observations."""
    anchor = anchor_of(obs)
    aggs = []
    for i, w in enumerate(windows):
        keep = in_window(F.col("date"), w, anchor)
        aggs += [F.count(F.when(keep, 1)).alias(f"n{i}"),
                 F.count(F.when(keep & F.col("date").isNotNull(), 1)).alias(f"d{i}")]
    counts = obs.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(w).cast("int").alias("window_days"), F.col(f"n{i}").alias("n_rows"),
                 F.col(f"d{i}").alias("n_dated_rows"))
        for i, w in enumerate(windows)
    ])
    return counts.select(F.inline(rows))
