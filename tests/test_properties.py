"""Laws that must hold whatever the data: order, windows, label stability, exact order statistics."""

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import reports
from pricelens.operators.cleaning import clean_price_sheets
from pricelens.operators.quantiles import exact_median, value_at_rank
from pricelens.operators.selection import Selection, filter_observations
from pricelens.plans import catalog
from pricelens.plans.export import observations_by_date
from pricelens.plans.selections import SelectionReports
from pricelens.sources.tables import load_price_tables


def test_value_at_rank_matches_sort(spark):
    rnd = random.Random(3)
    values = [rnd.choice([3490.0, 3.49, 0.0, -1.0, 1e12, 3500.0]) for _ in range(300)]
    values += [rnd.uniform(-5, 5) for _ in range(300)] + [1e-300, 5e300]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    ordered = sorted(values)
    for r in (0, 1, 299, 300, 301, 450, len(values) - 1):
        assert value_at_rank(df, "x", r) == ordered[r]


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 99, 101, 7]], "x double")
    assert exact_median(df, "x") == (6, float(np.median([5, 1, 3, 99, 101, 7])))
    df2 = spark.createDataFrame([(float(v),) for v in [98, 101, 3]], "x double")
    assert exact_median(df2, "x") == (3, 98.0)
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_median(empty, "x") == (0, None)


def test_observations_by_date_order(spark, sf_small):
    obs = catalog.observations(spark, sf_small)
    rows = observations_by_date(obs).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    dates = [r["date"] for r in rows]
    dated = [d for d in dates if d is not None]
    assert dated == sorted(dated)
    assert all(d is None for d in dates[len(dated):])


def test_wider_window_never_loses_rows(spark, sf_small):
    obs = catalog.observations(spark, sf_small)
    keys = []
    for w in (0, 30, 60, 90, None):
        keys.append({(r["sheet_id"], r["line_no"]) for r in filter_observations(obs, Selection(w)).collect()})
    for narrow, wide in zip(keys, keys[1:]):
        assert narrow <= wide
    undated = {(r["sheet_id"], r["line_no"]) for r in obs.where(F.col("date").isNull()).collect()}
    assert undated <= keys[0]


def test_selection_labels_ignore_region(spark, sf_small):
    obs = catalog.observations(spark, sf_small)
    # Made-up saved selections that differ only in region.
    sels = spark.createDataFrame(
        [(1, 60, None, None, None), (2, 60, "Southeast", None, None), (3, 60, "Red River Delta", None, None)],
        "selection_id bigint, window_days int, region string, egg_type string, market string")
    rep = {(r["selection_id"], r["region"]): (r["std_price"], r["volatility_level"])
           for r in SelectionReports(obs, sels).volatility_reports().collect()}
    for (sid, region), value in rep.items():
        if sid != 1:
            assert rep[(1, region)] == value


def test_selection_report_equals_single_view(spark, sf_small):
    obs = catalog.observations(spark, sf_small)
    sel = Selection(90, "Southeast", None, None)
    # A made-up saved selection.
    sels = spark.createDataFrame([(7, 90, "Southeast", None, None)],
                                 "selection_id bigint, window_days int, region string, egg_type string, market string")
    many = {r["region"]: (r["direction"], r["change_pct"])
            for r in SelectionReports(obs, sels).direction_reports().collect()}
    one = {r["region"]: (r["direction"], r["change_pct"]) for r in reports.direction_report(obs, sel).collect()}
    assert many == one


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    t = load_price_tables(spark, sf_small)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = sorted(clean_price_sheets(t.sheets, t.lines).select("sheet_id", "line_no", "price_vnd").collect())
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        b = sorted(clean_price_sheets(t.sheets, t.lines).select("sheet_id", "line_no", "price_vnd").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_trailing_window_counts_laws(spark, sf_small):
    counts = sorted(reports.summary.price_summary(catalog.observations(spark, sf_small)).collect())
    assert counts
    from pricelens.operators.selection import trailing_window_counts
    rows = {r["window_days"]: r for r in trailing_window_counts(catalog.observations(spark, sf_small)).collect()}
    order = [rows[30], rows[60], rows[90], rows[None]]
    assert [r["n_rows"] for r in order] == sorted(r["n_rows"] for r in order)
    assert len({r["n_rows"] - r["n_dated_rows"] for r in order}) == 1


@pytest.mark.parametrize("days", [0, 7])
def test_late_lines_larger_allowance_never_adds(spark, sf_small, days):
    from pricelens.sources.deliveries import current_sheets
    from pricelens.streaming.loads import late_lines
    obs = catalog.observations(spark, sf_small)
    t = load_price_tables(spark, sf_small)
    parts = current_sheets(t.sheets).select("sheet_id", "received_at").join(
        obs.groupBy("sheet_id").agg(F.max("date").alias("max_date")), "sheet_id", "left")
    small = {(r[0], r[1]) for r in late_lines(parts, obs, days).select("sheet_id", "line_no").collect()}
    large = {(r[0], r[1]) for r in late_lines(parts, obs, days + 30).select("sheet_id", "line_no").collect()}
    assert large <= small


def test_week_end_is_sunday(spark, sf_small):
    weeks = reports.weekly_report(catalog.observations(spark, sf_small)).select("week_end").distinct().collect()
    assert all(r[0].weekday() == 6 for r in weeks)
    assert isinstance(weeks[0][0], dt.date)


def test_approx_scale_decision_within_rank_tolerance(spark, sf_mid):
    from pricelens.plans import queries
    staged = catalog.cleaned(spark, sf_mid).read(spark, "staged").where("status = 'ok'")
    prices = sorted(r[0] for r in staged.select("selling_price_vnd").dropna().collect())
    row = queries.approx_price_scale_decision(spark, sf_mid).first()
    n = len(prices)
    assert row["n_prices"] == n
    ranks = [i + 1 for i, p in enumerate(prices) if p == row["median_price"]]
    assert min(abs(r - (n + 1) / 2) for r in ranks) <= max(1.0, 0.001 * n)
    exact = queries.price_scale_decision(spark, sf_mid).first()
    assert row["scaled"] == exact["scaled"] and row["factor"] == exact["factor"]
    assert exact["median_price"] == float(np.median(prices))


def test_approx_thresholds_within_rank_tolerance(spark, sf_mid):
    from pricelens.plans import queries
    devs = sorted(r[0] for r in queries.volatility_stats(spark, sf_mid).select("std_price").dropna().collect())
    row = queries.approx_volatility_thresholds(spark, sf_mid).first()
    n = len(devs)
    assert row["n_regions"] == n
    for q, p in ((row["q1"], 0.33), (row["q2"], 0.66)):
        ks = [k for k, v in enumerate(devs) if v == q]
        assert ks and min(abs(k - p * (n - 1)) for k in ks) <= max(1, 0.01 * n)


def test_grouped_exact_median_with_a_hot_group(spark):
    from pricelens.operators.quantiles import grouped_exact_median
    # Made-up values: group 1 holds almost all rows.
    rnd = random.Random(5)
    rows = [(1, float(rnd.randint(0, 400))) for _ in range(5001)]
    rows += [(2, float(v)) for v in (3, 1, 2, 10)] + [(3, 7.0), (3, None)]
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r["g"]: (r["n"], r["median"]) for r in grouped_exact_median(df, "g", "x").collect()}
    for g in (1, 2, 3):
        xs = [x for k, x in rows if k == g and x is not None]
        assert got[g] == (len(xs), float(np.median(xs)))
