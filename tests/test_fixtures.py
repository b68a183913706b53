"""Golden cases: small hand-made sheets with known cleaned rows and report values.

All sheets, markets and prices here are made up for the tests.
"""

import datetime as dt
import pytest

from pricelens.operators import reports
from pricelens.operators.cleaning import clean_price_sheets, staged_lines
from pricelens.operators.selection import Selection
from pricelens.operators.volatility import label_volatility, volatility_thresholds
from tests.sheets import T0, tables_from_csv

# A made-up sheet priced in thousands of VND, with a title line, padding, NA words and a bad date.
FX1 = """
,Price log,,,,,,,,,,,,,,
,Date,Unit,Buying,Selling,Qty,Market,Region,Type,Feed,Buyer,Weather,Event,Source,Notes,Extra
,2024-01-08,piece,3.0,3.5,100, Hanoi , North ,Chicken,12,trader,sunny,None,survey,"ok, checked",
,2024-01-07,piece,2.75,3.25,n/a,Hanoi,North,,12,trader,rain,Tet,survey,,
,not known,piece,,2.5,80,Can Tho,South,Duck,,,,,survey,,
,2024-01-09,piece,,call,60,Can Tho,South,Duck,,,,,survey,,
,2024-01-10,piece,,4,50,Hue,NONE, nan ,,,,,survey,,
,2024-01-11,piece,,0,10,Hue,Central,Duck,,,,,survey,,
,2024-02-01,piece,,"3,490",10,Hue,Central,Duck,,,,,survey,,
"""


@pytest.fixture(scope="module")
def fx1(spark):
    sheets, lines = tables_from_csv(spark, [(1, "a.csv", T0, FX1)])
    return clean_price_sheets(sheets, lines)


def test_fx1_rows(fx1):
    rows = [(r["date"], r["market"], r["region"], r["egg_type"], r["price_vnd"]) for r in fx1.collect()]
    want = [
        (dt.datetime(2024, 1, 7), "Hanoi", "North", "General egg prices", 3250.0),
        (dt.datetime(2024, 1, 8), "Hanoi", "North", "Chicken", 3500.0),
        (dt.datetime(2024, 1, 10), "Hue", None, "General egg prices", 4000.0),
        (dt.datetime(2024, 1, 11), "Hue", "Central", "Duck", 0.0),
    ]
    assert sorted(r for r in rows if r[0] is not None) == want
    assert [r for r in rows if r[0] is None] == [(None, "Can Tho", "South", "Duck", 2500.0)]


def test_fx1_buying_price_not_scaled(fx1):
    assert sorted(r[0] for r in fx1.select("buying_price_vnd").dropna().collect()) == [2.75, 3.0]


def test_fx1_summary_and_means(fx1):
    s = reports.price_summary(fx1).first()
    assert s["n_rows"] == 5
    assert s["avg_price"] == pytest.approx(2650.0)
    assert s["std_price"] == pytest.approx(1577.18, abs=0.01)
    assert reports.date_coverage(fx1).first()["last_date"] == dt.date(2024, 1, 11)
    means = {r["region"]: r["avg_price"] for r in reports.region_means(fx1).collect()}
    assert means == {"North": 3375.0, "South": 2500.0, "Central": 0.0}
    ext = reports.region_extremes(fx1).first()
    assert (ext["top_region"], ext["low_region"]) == ("North", "Central")


def _width_sheet(n_cols, rows):
    header = ",".join(f"h{i}" for i in range(n_cols))
    return "\n".join([header] + rows)


def test_fx2_wide_sheet_extras(spark):
    sheet = _width_sheet(18, [",2024-01-08,piece,,3500,1,M,R,Duck,,,,,,,,x0,x1"])
    sheets, lines = tables_from_csv(spark, [(1, "w.csv", T0, sheet)])
    row = clean_price_sheets(sheets, lines).first()
    assert row["extras"] == ["x0", "x1"]


def test_fx2_narrow_sheet_defaults_egg_type(spark):
    sheet = _width_sheet(8, [",2024-01-08,piece,,3500,1,M,R", ",2024-01-09,piece,,3600,1,M,R"])
    sheets, lines = tables_from_csv(spark, [(1, "n.csv", T0, sheet)])
    out = clean_price_sheets(sheets, lines).collect()
    assert {r["egg_type"] for r in out} == {"General egg prices"}
    assert {r["region"] for r in out} == {"R"}


def test_fx2_seven_columns_has_no_region(spark):
    sheet = _width_sheet(7, [",2024-01-08,piece,,3500,1,M"])
    sheets, lines = tables_from_csv(spark, [(1, "s.csv", T0, sheet)])
    obs = clean_price_sheets(sheets, lines)
    assert obs.first()["region"] is None
    assert reports.region_means(obs).count() == 0
    assert reports.price_summary(obs).first()["n_rows"] == 1


def test_fx2_four_columns_gives_no_observation(spark):
    sheet = _width_sheet(4, [",2024-01-08,piece,3500"])
    sheets, lines = tables_from_csv(spark, [(1, "f.csv", T0, sheet)])
    assert clean_price_sheets(sheets, lines).count() == 0


def test_fx2_overlong_line_rejects_sheet(spark):
    sheet = _width_sheet(8, [",2024-01-08,piece,,3500,1,M,R", ",2024-01-09,piece,,3600,1,M,R,extra"])
    sheets, lines = tables_from_csv(spark, [(1, "o.csv", T0, sheet)])
    assert clean_price_sheets(sheets, lines).count() == 0
    staged = staged_lines(sheets, lines).where("status = 'overlong_sheet'")
    assert staged.count() == 2


@pytest.mark.parametrize("first_egg, dropped", [("Chicken egg", True), ("Duck", False)])
def test_fx2_header_test_only_first_row(spark, first_egg, dropped):
    rows = [f",2024-01-08,piece,,3500,1,M,R,{first_egg}", ",2024-01-09,piece,,3600,1,M,R,Chicken egg"]
    sheets, lines = tables_from_csv(spark, [(1, "h.csv", T0, _width_sheet(9, rows))])
    n = clean_price_sheets(sheets, lines).count()
    assert n == (1 if dropped else 2)


@pytest.mark.parametrize("prices, want", [
    (["3490", "3500"], [3490.0, 3500.0]),
    (["99", "101"], [99.0, 101.0]),
    (["98", "101"], [98000.0, 101000.0]),
    (["3.25", "3.5", "3490"], [3250.0, 3500.0, 3490000.0]),
])
def test_fx2_price_scale(spark, prices, want):
    rows = [f",2024-01-0{i + 1},piece,,{p},1,M,R,Duck" for i, p in enumerate(prices)]
    sheets, lines = tables_from_csv(spark, [(1, "p.csv", T0, _width_sheet(9, rows))])
    got = sorted(r[0] for r in clean_price_sheets(sheets, lines).select("price_vnd").collect())
    assert got == sorted(want)


OBS_SCHEMA = "sheet_id bigint, line_no int, date timestamp_ntz, region string, market string, egg_type string, price_vnd double"


def _obs(spark, rows):
    return spark.createDataFrame(rows, OBS_SCHEMA)


@pytest.fixture(scope="module")
def fx3(spark):
    rows = [
        (1, 1, dt.datetime(2024, 3, 31, 12), None, "Hanoi", "Chicken", 3000.0),
        (1, 2, dt.datetime(2024, 3, 1, 12), "North", "Hanoi", "Chicken", 3100.0),
        (1, 3, dt.datetime(2024, 3, 1, 11, 59, 59), "North", "Hanoi", "Duck", 3200.0),
        (1, 4, dt.datetime(2024, 1, 7, 23, 59, 59), "South", "Can Tho", "Duck", 2500.0),
        (1, 5, dt.datetime(2024, 1, 8), "South", "Can Tho", "Duck", 2600.0),
        (1, 6, None, "South", None, "Duck", 2700.0),
    ]
    return _obs(spark, rows)


@pytest.mark.parametrize("sel, want", [
    (Selection(30), {1, 2, 6}),
    (Selection(60), {1, 2, 3, 6}),
    (Selection(90), {1, 2, 3, 4, 5, 6}),
    (Selection(30, region="South"), {6}),
    (Selection(egg_type="Duck", market="Hanoi"), {3}),
    (Selection(region="north"), set()),
])
def test_fx3_windows(fx3, sel, want):
    got = {r["line_no"] for r in reports.view(fx3, sel).collect()}
    assert got == want


def test_fx3_week_ends(fx3):
    weeks = {(r["region"], r["week_end"]) for r in reports.weekly_report(fx3).collect()}
    assert weeks == {("North", dt.date(2024, 3, 3)), ("South", dt.date(2024, 1, 7)), ("South", dt.date(2024, 1, 14))}


FX4 = {
    "Edge": [3000, 3000, 3030, 3030, None],
    "Fall": [3000, 3000, 2400, 2400, None],
    "Gap": [2000, 2000, 2100, None, 2100],
    "Over": [2500, 2500, 2526, 2526, None],
    "Rise": [3000, 3000, 3300, 3300, None],
    "Short": [3000, 3100, 3200, None, None],
    "Single": [3000, None, None, None, None],
    "Zero": [0, 0, 1000, 1000, None],
}
FX4_DAYS = [dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 14), dt.datetime(2024, 1, 21),
            dt.datetime(2024, 1, 28), dt.datetime(2024, 3, 3)]
FX4_WANT = {
    "Edge": ("→ Sideways", 1.0, 17.32, "Stable"),
    "Fall": ("↓ Down", -20.0, 346.41, "Risky"),
    "Gap": ("↑ Up", 5.0, 57.74, "Moderate"),
    "Over": ("↑ Up", 1.0, 15.01, "Stable"),
    "Rise": ("↑ Up", 10.0, 173.21, "Risky"),
    "Short": ("→ Not enough data", None, 100.0, "Moderate"),
    "Single": ("→ Not enough data", None, None, "Not enough data"),
    "Zero": ("→ Not enough data", None, 577.35, "Risky"),
}


def _fx4_rows(override=None):
    rows, n = [], 0
    for region, prices in FX4.items():
        for day, p in zip(FX4_DAYS, prices):
            if p is None:
                continue
            for price in (override or {}).get((region, day), [p]):
                n += 1
                rows.append((1, n, day, region, "M", "Duck", float(price)))
    return rows


@pytest.fixture(scope="module")
def fx4(spark):
    return _obs(spark, _fx4_rows())


def test_fx4_direction_and_volatility(fx4):
    d = {r["region"]: (r["direction"], r["change_pct"]) for r in reports.direction_report(fx4).collect()}
    v = {r["region"]: (r["std_price"], r["volatility_level"]) for r in reports.volatility_report(fx4).collect()}
    for region, (direction, change, std, level) in FX4_WANT.items():
        assert d[region][0] == direction, region
        assert d[region][1] == change, region
        if std is None:
            assert v[region][0] is None
        else:
            assert v[region][0] == pytest.approx(std, abs=0.01), region
        assert v[region][1] == level, region
    th = volatility_thresholds(reports.baseline_stats(fx4)).first()
    assert th["q1"] == pytest.approx(56.93, abs=0.01)
    assert th["q2"] == pytest.approx(170.28, abs=0.01)
    top = reports.most_volatile_region_report(fx4).first()
    assert top["region"] == "Zero"


def test_fx4_label_ignores_region_filter(fx4):
    rows = reports.volatility_report(fx4, Selection(region="Rise")).collect()
    assert [(r["region"], r["volatility_level"]) for r in rows] == [("Rise", "Risky")]


def test_fx4_direction_uses_weekly_means(spark):
    alt = _obs(spark, _fx4_rows({("Rise", dt.datetime(2024, 1, 28)): [3200, 3400]}))
    d = {r["region"]: (r["direction"], r["change_pct"]) for r in reports.direction_report(alt).collect()}
    assert d["Rise"] == ("↑ Up", 10.0)


@pytest.mark.parametrize("devs, q1, q2, levels", [
    ([None], None, None, ["Not enough data"]),
    ([10.0], 10.0, 10.0, ["Stable"]),
    ([10.0, 20.0, None], 15.0, 15.0, ["Stable", "Risky", "Not enough data"]),
    ([10.0, 20.0, 30.0], 16.6, 23.2, ["Stable", "Moderate", "Risky"]),
    ([10.0, 20.0, 30.0, 40.0], 19.9, 29.8, ["Stable", "Moderate", "Risky", "Risky"]),
    ([10.0, 10.0, 10.0], 10.0, 10.0, ["Stable", "Stable", "Stable"]),
])
def test_fx5_thresholds(spark, devs, q1, q2, levels):
    stats = spark.createDataFrame([(f"r{i}", d) for i, d in enumerate(devs)], "region string, std_price double")
    th = volatility_thresholds(stats).first()
    if q1 is None:
        assert th["q1"] is None and th["q2"] is None
    else:
        assert th["q1"] == pytest.approx(q1) and th["q2"] == pytest.approx(q2)
    got = [r["volatility_level"] for r in label_volatility(stats).orderBy("region").collect()]
    assert got == levels
