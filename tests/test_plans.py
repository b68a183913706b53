"""Plan checks: JVM-side operators only, one shuffle of the raw lines, filters pushed to the scan."""

import pytest

from pricelens.operators import reports
from pricelens.operators.cleaning import clean_price_sheets, staged_from_deliveries, staged_lines
from pricelens.sources.deliveries import latest_sheet_deliveries
from pricelens.operators.revisions import sheet_revision_history
from pricelens.operators.selection import Selection
from pricelens.plans import catalog
from pricelens.plans.selections import SelectionReports
from pricelens.sources.tables import load_price_tables
from tests.sheets import LINES_SCHEMA, SHEETS_SCHEMA, T0


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def obs(spark, sf_small):
    return catalog.observations(spark, sf_small)


@pytest.mark.parametrize("build", [
    lambda o, s: reports.direction_report(o),
    lambda o, s: reports.volatility_report(o, Selection(90, "Southeast")),
    lambda o, s: reports.region_extremes(o, Selection(30)),
    lambda o, s: SelectionReports(o, s).volatility_reports(),
    lambda o, s: SelectionReports(o, s).summaries(),
])
def test_reports_run_without_python(spark, sf_small, obs, build):
    sels = load_price_tables(spark, sf_small).selections
    plan = plan_of(build(obs, sels))
    assert not any(node in plan for node in PYTHON_NODES)


def test_cleaning_shuffles_and_sorts_lines_once(spark, sf_small):
    t = load_price_tables(spark, sf_small)
    plan = plan_of(staged_from_deliveries(latest_sheet_deliveries(t.sheets, t.lines)))
    assert not any(node in plan for node in PYTHON_NODES)
    exchanges = [ln for ln in plan.split("\n") if "Exchange" in ln and "Broadcast" not in ln]
    # lines by sheet, current sheets by sheet, sheets by file path
    assert len(exchanges) <= 3
    sorts = [ln for ln in plan.split("\n") if " Sort [sheet_id" in ln]
    assert len(sorts) == 1 and "line_no" in sorts[0]


def test_dimension_filter_reaches_parquet_scan(spark, obs):
    df = reports.view(obs, Selection(region="Southeast", egg_type="Chicken"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text
    assert "EqualTo(region,Southeast)" in text
    assert "EqualTo(egg_type,Chicken)" in text


def test_scan_reads_only_needed_columns(spark, obs):
    text = plan_of(reports.region_means(obs))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<region:string,price_vnd:double>"


def test_lazy_cleaning_has_no_python(spark, sf_small):
    t = load_price_tables(spark, sf_small)
    assert not any(node in plan_of(clean_price_sheets(t.sheets, t.lines)) for node in PYTHON_NODES)


def test_revisions_compare_lines_without_moving_their_cells(spark):
    sheets = spark.createDataFrame([(1, "a.csv", T0, None, "survey"), (2, "a.csv", T0, None, "survey")], SHEETS_SCHEMA)
    lines = spark.createDataFrame(
        [(1, 1, ["ab", "c"]), (2, 1, ["a", "bc"]), (1, 2, ["a", ""]), (2, 2, ["a"]), (1, 3, ["a,b"]), (2, 3, ["a,b"])], LINES_SCHEMA)
    history = sheet_revision_history(sheets, lines)
    moved = [ln for ln in plan_of(history).split("\n") if "Aggregate(" in ln or "Window " in ln]
    assert moved and not any("cells" in ln for ln in moved)
    assert [(r["n_added"], r["n_removed"], r["n_changed"]) for r in history.orderBy("sheet_id").collect()] == [(3, 0, 0), (0, 0, 2)]
