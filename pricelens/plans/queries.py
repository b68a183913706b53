"""One function per named query: ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the ``price_sheets``, ``price_lines`` and
``saved_selections`` Parquet tables.  Queries over observations use the
cleaning job's published table (run once per session and folder); jobs whose
purpose is to write a table publish it and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import cleaning, history, reports, seasons, selection as sel_ops
from pricelens.operators.quantiles import exact_median
from pricelens.operators.selection import VIEW_COLUMNS
from pricelens.operators.trend import weekly_means as weekly_of
from pricelens.plans import catalog, storage, sweeps
from pricelens.plans.selections import SelectionReports
from pricelens.sources.deliveries import current_sheets
from pricelens.sources.deliveries import latest_sheet_deliveries as deliveries_of
from pricelens.sources.deliveries import replaced_deliveries
from pricelens.sources.sheet_reader import read_sheet_lines as reader_of
from pricelens.sources.sheet_reader import rejected_sheets


def _publish(spark: SparkSession, tables_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Replace the report ``name`` for this folder of tables, and return it as written."""
    table = storage.place_of(spark, name, tables_dir)
    storage.publish(df, table)
    return storage.read_current(spark, table)


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.observations(spark, tables_dir)


def _reader_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = catalog.tables(spark, tables_dir)
    return reader_of(deliveries_of(t.sheets, t.lines))


def _header_free(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_embedded_header(_reader_rows(spark, tables_dir))


def _decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.cleaned(spark, tables_dir).read(spark, "decision")


# -- sources and cleaning steps ------------------------------------------------

def latest_sheet_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = catalog.tables(spark, tables_dir)
    return deliveries_of(t.sheets, t.lines)


def read_sheet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader rows of the accepted sheets; sheets with an over-long line are recorded in a side table."""
    t = catalog.tables(spark, tables_dir)
    _publish(spark, tables_dir, rejected_sheets(deliveries_of(t.sheets, t.lines)), "rejected_sheets")
    return _reader_rows(spark, tables_dir)


def drop_embedded_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _header_free(spark, tables_dir)


def parse_sheet_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_sheet_dates(_header_free(spark, tables_dir))


def parse_numeric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_numeric_cells(_header_free(spark, tables_dir))


def normalize_text_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_text_cells(_header_free(spark, tables_dir))


def price_scale_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of all selling prices and the thousands-of-VND decision (one row)."""
    staged = catalog.cleaned(spark, tables_dir).read(spark, "staged").where(F.col("status") == "ok")
    n, median = exact_median(staged, "selling_price_vnd")
    scaled = None if median is None else median < cleaning.KVND_MEDIAN_THRESHOLD
    factor = None if scaled is None else (cleaning.KVND_FACTOR if scaled else 1.0)
    return spark.createDataFrame(
        [(n, median, scaled, factor)], "n_prices bigint, median_price double, scaled boolean, factor double")


def approx_price_scale_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same decision from a one-pass approximate median (rank error at most n / 10000)."""
    staged = catalog.cleaned(spark, tables_dir).read(spark, "staged").where(F.col("status") == "ok")
    x = F.col("selling_price_vnd")
    agg = staged.agg(F.count(x).alias("n_prices"), F.percentile_approx(x, 0.5, 10000).alias("median_price"))
    scaled = F.col("median_price") < F.lit(cleaning.KVND_MEDIAN_THRESHOLD)
    return agg.select(
        "n_prices", "median_price", scaled.alias("scaled"),
        F.when(scaled, F.lit(cleaning.KVND_FACTOR)).when(~scaled, F.lit(1.0)).alias("factor"),
    )


def clean_price_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _obs(spark, tables_dir)


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.cleaned(spark, tables_dir).read(spark, "quarantine")


def sheet_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.cleaned(spark, tables_dir).read(spark, "load_report")


# -- the user's view and its reports ----------------------------------------------

def filter_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_ops.filter_observations(_obs(spark, tables_dir))


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.date_coverage(_obs(spark, tables_dir))


def price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_summary(_obs(spark, tables_dir))


def region_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_means(_obs(spark, tables_dir))


def region_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_extremes(_obs(spark, tables_dir))


def weekly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_report(_obs(spark, tables_dir))


def recent_vs_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_vs_previous_report(_obs(spark, tables_dir))


def direction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, reports.direction_report(_obs(spark, tables_dir)), "direction_report")


def volatility_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, reports.volatility_report(_obs(spark, tables_dir)), "volatility_report")


def most_volatile_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.most_volatile_region_report(_obs(spark, tables_dir))


def rank_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rank_volatility_report(_obs(spark, tables_dir))


def baseline_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_ops.baseline_scope(_obs(spark, tables_dir)).select(*VIEW_COLUMNS)


def volatility_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.baseline_stats(_obs(spark, tables_dir))


def volatility_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.baseline_thresholds(_obs(spark, tables_dir))


def approx_volatility_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut points from approximate quantiles (one pass, for sweeps over many groups)."""
    stats = reports.baseline_stats(_obs(spark, tables_dir))
    x = F.col("std_price")
    n = F.count(x)
    qs = F.percentile_approx(x, F.array(F.lit(0.33), F.lit(0.66)), 10000)
    med = F.percentile_approx(x, 0.5, 10000)
    return stats.agg(
        F.when(n >= 3, qs[0]).otherwise(med).alias("q1"),
        F.when(n >= 3, qs[1]).otherwise(med).alias("q2"),
        n.alias("n_regions"),
    )


def baseline_volatility_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.baseline_volatility_levels(_obs(spark, tables_dir))


def dashboard_filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_ops.dashboard_filter_options(_obs(spark, tables_dir))


def latest_observation_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_ops.latest_date(_obs(spark, tables_dir))


def trailing_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sel_ops.trailing_window_counts(_obs(spark, tables_dir))


def observations_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observations in date order with their position, written in that order."""
    from pricelens.plans.export import observations_by_date as export
    return _publish(spark, tables_dir, export(_obs(spark, tables_dir)), "observations_by_date")


# -- saved selections ------------------------------------------------------------

def _selection_reports(spark: SparkSession, tables_dir: str) -> SelectionReports:
    return SelectionReports(_obs(spark, tables_dir), catalog.selections(spark, tables_dir))


def selection_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, _selection_reports(spark, tables_dir).summaries(), "selection_summaries")


def selection_region_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, _selection_reports(spark, tables_dir).region_means(), "selection_region_means")


def selection_region_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _selection_reports(spark, tables_dir).region_extremes()


def selection_weekly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, _selection_reports(spark, tables_dir).weekly_series(), "selection_weekly_series")


def selection_direction_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, _selection_reports(spark, tables_dir).direction_reports(), "selection_direction_reports")


def selection_volatility_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _publish(spark, tables_dir, _selection_reports(spark, tables_dir).volatility_reports(),
                    "selection_volatility_reports")


def selection_most_volatile_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _selection_reports(spark, tables_dir).most_volatile_region()


def saved_selection_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _obs(spark, tables_dir)
    sels = catalog.selections(spark, tables_dir)
    summaries = _selection_reports(spark, tables_dir).summaries().select("selection_id", "has_rows")
    from pricelens.plans.selection_check import saved_selection_check as check
    return check(sels, sel_ops.dashboard_filter_options(obs), summaries)


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelens.plans.refresh import refresh_dashboard as refresh
    t = catalog.tables(spark, tables_dir)
    return refresh(spark, _obs(spark, tables_dir), t.selections, storage.place_of(spark, "dashboard", tables_dir))


# -- sweeps over dimension values and windows ------------------------------------------

def direction_by_egg_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.direction_by(_obs(spark, tables_dir), "egg_type")


def direction_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.direction_by(_obs(spark, tables_dir), "market")


def volatility_by_egg_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.volatility_by(_obs(spark, tables_dir), "egg_type")


def volatility_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.volatility_by(_obs(spark, tables_dir), "market")


def direction_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.direction_by_window(_obs(spark, tables_dir))


def region_means_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.region_means_by_window(_obs(spark, tables_dir))


def weekly_means_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.weekly_means_by(_obs(spark, tables_dir), "market").select(
        "market", "region", "week_end", "avg_price")


def weekly_means_by_egg_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.weekly_means_by(_obs(spark, tables_dir), "egg_type").select(
        "egg_type", "region", "week_end", "avg_price")


# -- history ----------------------------------------------------------------------

def _weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_of(_obs(spark, tables_dir))


def direction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.direction_history(_weekly(spark, tables_dir))


def direction_signal_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.direction_signal_hit_rate(_weekly(spark, tables_dir))


def volatility_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.volatility_history(_obs(spark, tables_dir))


def region_price_rank_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.region_price_rank_by_week(_weekly(spark, tables_dir))


def weekly_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.weekly_coverage_gaps(_weekly(spark, tables_dir))


# -- audits -------------------------------------------------------------------------


# -- incremental load -----------------------------------------------------------------

INGEST_RUNS = 4


# -- models ------------------------------------------------------------------------------


# -- added reports ---------------------------------------------------------------------------


def market_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.market_price_spread(_obs(spark, tables_dir))


def egg_type_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sweeps.egg_type_premium(_obs(spark, tables_dir))


# -- analysis table and what is built on it -----------------------------------------------------

def conform_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations in one price unit and with one spelling per name, as written for analysis."""
    return catalog.conformed(spark, tables_dir)


def like_for_like_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.price_index(spark, tables_dir)


def price_level_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelens.operators.price_index import price_level_breaks as breaks
    return breaks(catalog.price_index(spark, tables_dir))


def seasonal_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.seasonal_price_index(catalog.price_index(spark, tables_dir))


def price_margin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasons.price_margin_report(catalog.conformed(spark, tables_dir))


def feed_cost_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelens.operators.feed import feed_cost_at_sale as with_feed
    return with_feed(catalog.conformed(spark, tables_dir))


def price_quantile_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price quantiles at three levels, from the written daily summaries."""
    from pricelens.operators.rollup import daily_price_sketches
    from pricelens.operators.rollup import price_quantile_rollup as rollup
    daily = _publish(spark, tables_dir, daily_price_sketches(catalog.conformed(spark, tables_dir)), "daily_price_sketches")
    return rollup(daily)


# -- deliveries over time --------------------------------------------------------------------------

def published_direction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each region's published direction changed as sheets arrived."""
    from pricelens.operators.publication import published_direction_changes as changes
    t = catalog.tables(spark, tables_dir)
    current = catalog.cleaned(spark, tables_dir).read(spark, "staged")
    replaced = cleaning.staged_from_deliveries(replaced_deliveries(t.sheets, t.lines))
    priced = [rows.where("status = 'ok' and selling_price_vnd is not null").select(
        "sheet_id", "date", "region", F.col("selling_price_vnd").alias("price")) for rows in (current, replaced)]
    return changes(priced[0].unionAll(priced[1]), t.sheets)


def sheet_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricelens.operators.revisions import sheet_revision_history as revisions
    t = catalog.tables(spark, tables_dir)
    return revisions(t.sheets, t.lines)


def market_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested names for markets that look misspelled, from the written list of names."""
    from pricelens.operators.market_names import market_name_matches as matches
    from pricelens.operators.market_names import market_names
    return matches(_publish(spark, tables_dir, market_names(catalog.conformed(spark, tables_dir)), "market_names"))
