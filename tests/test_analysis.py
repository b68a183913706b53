"""The analysis table and the reports built on it, against rows worked out by hand or one by one."""

import datetime as dt
import itertools
import math
import random
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import cleaning, reports
from pricelens.operators.conform import conform_observations, spellings
from pricelens.operators.feed import feed_cost_at_sale
from pricelens.operators.market_names import bare, market_name_matches, market_names
from pricelens.operators.price_index import best_runs, like_for_like_index, price_level_breaks
from pricelens.operators.publication import published_direction_changes
from pricelens.operators.revisions import sheet_revision_history
from pricelens.operators.rollup import daily_price_sketches, price_quantile_rollup
from pricelens.operators.seasons import price_margin_report, seasonal_price_index
from tests.sheets import tables_from_csv

OBSERVED = ("sheet_id bigint, line_no int, date timestamp_ntz, market string, region string, egg_type string, "
            "selling_price_vnd double, buying_price_vnd double, feed_cost_vnd double, quantity_sold double")
CONFORMED = ("sheet_id bigint, line_no int, date timestamp_ntz, market string, region string, egg_type string, "
             "price_vnd double, buying_vnd double, feed_vnd double, quantity_sold double")
ACCENT = "Chợ Lớn"


def day(text):
    return dt.date.fromisoformat(text)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_units_and_spellings(spark):
    names = [
        ("Ben  Luc", "South", "Duck"), ("BEN LUC", "South", "duck"), ("BEN LUC", "SOUTH", "duck"),
        (ACCENT, "-", "GENERAL egg prices"), (unicodedata.normalize("NFD", ACCENT).upper(), None, "--"), ("Ben Luc", "South", "Duck"),
    ]
    prices = [3.4, 99.0, 101.0, 3400.0, 50.0, 4000.0]
    sheets = [1, 1, 2, 2, 3, 3]
    obs = spark.createDataFrame(
        [(s, i, None, *n, p, 2.0, None, 7.0) for i, (s, n, p) in enumerate(zip(sheets, names, prices))], OBSERVED)
    got = conform_observations(obs, spellings(obs)).orderBy("line_no").collect()
    # Sheet 1 has its median below 100; sheet 3's is exactly 2025.
    assert [r.price_vnd for r in got] == [3400.0, 99000.0, 101.0, 3400.0, 50.0, 4000.0]
    assert [r.buying_vnd for r in got] == [2000.0, 2000.0, 2.0, 2.0, 2.0, 2.0]
    # "BEN LUC" is commonest; of two spellings seen once the smaller text wins: capitals sort first.
    nfd = unicodedata.normalize("NFD", ACCENT).upper()
    assert [r.market for r in got] == ["BEN LUC"] * 3 + [min(ACCENT, nfd)] * 2 + ["BEN LUC"]
    assert [r.region for r in got] == ["South", "South", "South", None, None, "South"]
    assert [r.egg_type for r in got] == ["Duck", "Duck", "Duck", "General egg prices", "General egg prices", "Duck"]


def test_index_links_shared_items_only(spark):
    w = [dt.datetime(2024, 1, d) for d in (1, 8, 15, 22)]
    seen = [
        (w[0], "A", "Duck", 100.0), (w[0], "A", "Duck", 300.0), (w[0], "B", "Duck", 50.0),
        # Only A is shared with the first week: from 200 to 220.
        (w[1], "A", "Duck", 220.0), (w[1], "C", "Duck", 9999.0),
        # Nothing shared with the second week; B with the first: from 50 to 60.
        (w[2], "B", "Duck", 60.0), (w[2], "D", "Duck", 1.0),
        # Linked with the third week by D only, though A and C are older acquaintances.
        (w[3], "D", "Duck", 2.0), (w[3], "A", "Duck", 1.0), (w[3], "C", "Duck", 1.0),
        # No items: mixed kinds, no market, no price.
        (w[3], "B", "General egg prices", 5.0), (w[3], None, "Duck", 5.0), (w[3], "B", "Duck", 0.0),
    ]
    table = [(1, i, d, m, "R", e, p, None, None, None) for i, (d, m, e, p) in enumerate(seen)]
    table += [(2, i, w[i], "X" * (i + 1), "Q", "Duck", 5.0, None, None, None) for i in range(2)]
    got = {(r.region, r.week_end): r for r in like_for_like_index(spark.createDataFrame(table, CONFORMED)).collect()}
    ends = [day(f"2024-01-{d:02}") for d in (7, 14, 21, 28)]
    want = [(ends[0], None, 0, 100.0), (ends[0], ends[0], 1, 110.0), (ends[0], ends[0], 1, 120.0), (ends[0], ends[2], 1, 240.0)]
    for end, (base, link, n, index) in zip(ends, want):
        r = got["R", end]
        assert (r.base_week, r.link_week, r.n_items) == (base, link, n) and math.isclose(r.price_index, index)
    # A region whose weeks share nothing starts anew each week.
    assert [(got["Q", e].base_week, got["Q", e].price_index) for e in ends[:2]] == [(e, 100.0) for e in ends[:2]]
    assert len(got) == 6


def cut_cost(y, starts, penalty):
    runs = [y[a:b] for a, b in zip(starts, [*starts[1:], len(y)])]
    return sum(((r - r.mean()) ** 2).sum() + penalty for r in runs)


def test_breaks_cost_least(spark):
    rng = np.random.default_rng(4)
    for n in (1, 2, 5, 9):
        for penalty in (0.01, 0.3, 5):
            y = rng.standard_normal(n)
            cuts = (c for k in range(n) for c in itertools.combinations(range(1, n), k))
            least = min(cut_cost(y, [0, *c], penalty) for c in cuts)
            assert math.isclose(cut_cost(y, best_runs(y, penalty), penalty), least)
    base, weeks = day("2024-01-07"), [day("2024-01-07") + dt.timedelta(7 * i) for i in range(6)]
    index = spark.createDataFrame(
        [("R", base, w, p) for w, p in zip(weeks, (100.0, 100.0, 100.0, 200.0, 200.0, 200.0))] + [("S", base, base, 100.0)],
        "region string, base_week date, week_end date, price_index double")
    got = [tuple(r) for r in price_level_breaks(index).orderBy("region", "start_week").collect()]
    assert [r[:5] for r in got] == [
        ("R", base, weeks[0], weeks[2], 3), ("R", base, weeks[3], weeks[5], 3), ("S", base, base, base, 1)]
    assert np.allclose([r[5] for r in got], [100, 200, 100])


def test_feed_price_is_the_latest_known(spark):
    d = [dt.datetime(2024, 1, n, 9) for n in (1, 2, 3, 9)]
    seen = [
        (d[0], "R", 100.0, None), (d[1], "R", 200.0, 10.0), (d[1], "R", None, 30.0), (d[1], "R", 400.0, 0.0),
        (d[2], "R", 200.0, -5.0), (d[3], "R", 200.0, 50.0), (d[3], "R", 0.0, 70.0), (d[2], "S", 10.0, None),
        (None, "R", 10.0, 1.0), (d[0], None, 10.0, 1.0),
    ]
    table = [(1, i, t, "M", r, "Duck", p, None, f, None) for i, (t, r, p, f) in enumerate(seen)]
    second, ninth = day("2024-01-02"), day("2024-01-09")
    assert rows(feed_cost_at_sale(spark.createDataFrame(table, CONFORMED))) == [
        (1, 0, None, None, None), (1, 1, second, 20.0, 0.1), (1, 3, second, 20.0, 0.05), (1, 4, second, 20.0, 0.1),
        (1, 5, ninth, 60.0, 0.3), (1, 7, None, None, None)]


def test_seasons_need_whole_years_of_one_series(spark):
    def year(region, n, levels, base="2020-01-05"):
        return [(region, day(base), day(f"{n}-{m:02}-15"), float(p)) for m, p in enumerate(levels, 1)]

    even, june = [100] * 12, [100] * 5 + [210] + [100] * 5 + [90]
    table = year("R", 2021, even) + year("R", 2022, june) + year("R", 2023, even[:11])
    # June of 2022 has two weeks, with a mean of 200 together; the year's mean is then 107.5.
    table.append(("R", day("2020-01-05"), day("2022-06-22"), 190.0))
    # A new series starts within this year.
    table += year("S", 2021, even[:11]) + [("S", day("2021-12-05"), day("2021-12-05"), 100.0)]
    index = spark.createDataFrame(table, "region string, base_week date, week_end date, price_index double")
    got = {(r.region, r.month): (r.seasonal_index, r.n_years) for r in seasonal_price_index(index).collect()}
    assert set(got) == {("R", m) for m in range(1, 13)} and {n for _, n in got.values()} == {2}
    assert math.isclose(got["R", 6][0], 50 * (1 + 200 / 107.5)) and math.isclose(got["R", 12][0], 50 * (1 + 90 / 107.5))
    assert math.isclose(sum(v for v, _ in got.values()), 1200)


def test_margins_use_only_rows_with_both_prices(spark):
    d, late = dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1)
    seen = [
        (d, "R", 300.0, 200.0, None), (d, "R", 100.0, 300.0, 1000.0), (d, "R", 600.0, 0.0, 400.0), (d, "R", 50.0, None, -1.0),
        (late, "R", 70.0, None, None), (d, "R", 0.0, 5.0, 5.0), (None, "R", 9.0, 5.0, 5.0), (d, None, 9.0, 5.0, 5.0),
    ]
    table = [(1, i, t, "M", r, "Duck", p, b, f, None) for i, (t, r, p, b, f) in enumerate(seen)]
    assert rows(price_margin_report(spark.createDataFrame(table, CONFORMED))) == [
        ("R", "Duck", day("2024-01-01"), 2, -50.0, -20.0, 2, 2.0), ("R", "Duck", day("2024-02-01"), 0, None, None, 0, None)]


def test_merged_quantiles_are_close(spark):
    rng = random.Random(8)
    start = dt.datetime(2024, 1, 1)
    seen = [(start + dt.timedelta(rng.randrange(60)), rng.choice(["A", "B", None]), rng.choice("RS"), float(rng.choice([3, 3000, rng.random() * 1e4])))
            for _ in range(20_000)] + [(start, "C", "R", 7.0), (start, "C", "R", -7.0), (None, "C", "R", 7.0)]
    table = [(1, i, t, m, r, "Duck", p, None, None, None) for i, (t, m, r, p) in enumerate(seen)]
    groups = defaultdict(list)
    for t, m, r, p in seen:
        if t and p > 0:
            month = t.date().replace(day=1)
            for key in [("region", r, "(All)"), ("country", "(All)", "(All)")] + ([("market", r, m)] if m else []):
                groups[(*key, month)].append(p)
    got = price_quantile_rollup(daily_price_sketches(spark.createDataFrame(table, CONFORMED).repartition(7))).collect()
    assert {(r.level, r.region, r.market, r.month) for r in got} == set(groups)
    for r in got:
        prices = np.array(groups[r.level, r.region, r.market, r.month])
        assert r.n_rows == len(prices) and r.p10 <= r.p50 <= r.p90
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert value in prices
            assert (prices < value).mean() <= share + 0.02 and (prices <= value).mean() >= share - 0.02


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_match_as_if_all_were_compared(spark):
    rng = random.Random(2)
    names = {"Chợ Đầm", "Cho Dam", "Market 1", "Market 2", "Marke 2", "aaaaaaaaaa", "aaaaaaaaaaaa", "ab", "a", "Ab"}
    for base in ("Binh An wholesale", "Cai Be market", "Dak Mil market", "Phu Xa market", "Tra On 12 depot"):
        for _ in range(20):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(len(text))] = rng.choice(["", "x", "é", "aa", "1"])
            names.add("".join(text))
    counts = {name: rng.choice([1, 2, 2, 9]) for name in sorted(names)}
    table = [(1, i, None, m, "R", "Duck", 1.0, None, None, None) for i, m in enumerate(m for m, n in counts.items() for _ in range(n))]
    want = []
    for a in counts:
        found = []
        for b in counts:
            x, y = bare(a), bare(b)
            if (-counts[b], b) < (-counts[a], a) and [c for c in x if c.isdigit()] == [c for c in y if c.isdigit()]:
                if 5 * (d := distance(x, y)) <= min(len(x), len(y)):
                    found.append((d, -counts[b], b))
        if found:
            d, n, b = min(found)
            want.append((a, b, d, counts[a], -n))
    matched = rows(market_name_matches(market_names(spark.createDataFrame(table, CONFORMED))))
    assert matched == sorted(want, key=str) and len(want) > 20
    assert bare("Chợ Đầm") == "cho dam"


def test_revisions_by_hand(spark):
    t = [dt.datetime(2024, 3, d) for d in (1, 2, 3)]
    sheets, lines = tables_from_csv(spark, [
        (7, "a.csv", t[0], "h\n1,x\n2,x\n3,x"),
        # Line 2 differs, line 3 is blank, lines 4 and 5 are new.
        (3, "a.csv", t[1], "h\n1,x\n2,y\n\n4,x\n5,x"),
        (9, "a.csv", t[1], "h"),
        (8, "a.csv", t[2], "h\n1,x"),
        (1, "b.csv", t[0], "h\n1,x\n1,x"),
    ])
    got = sheet_revision_history(sheets, lines.unionAll(lines)).orderBy("file_path", "revision").collect()
    assert [tuple(r)[3:] + (r.sheet_id,) for r in got] == [
        (1, None, 3, 3, 0, 0, 7), (2, 7, 4, 2, 1, 1, 3), (3, 3, 0, 0, 4, 0, 9), (4, 9, 1, 1, 0, 0, 8), (1, None, 2, 2, 0, 0, 1)]


HEADER = ",date,unit,buying_price_vnd,selling_price_vnd,quantity_sold,market,region"


def test_published_changes_equal_a_report_for_every_day(spark):
    rng = random.Random(6)
    sheets = []
    for i in range(16):
        arrived = dt.datetime(2024, 6, 1 + i // 2, rng.randrange(24))
        body = [f",2024-0{rng.randint(1, 3)}-{rng.randint(1, 28):02},,,{rng.randint(2000, 5000)},,M,{rng.choice(['R', 'S'])}" for _ in range(rng.randrange(5))]
        sheets.append((i, f"{rng.randrange(8)}.csv", arrived, "\n".join([HEADER, *body])))
    sheet_table, lines = tables_from_csv(spark, sheets)
    want, before = [], {}
    for last in sorted({s[2].date() for s in sheets}):
        known = sheet_table.where(F.to_date("received_at") <= F.lit(last))
        now = {r.region: r for r in reports.direction_report(cleaning.clean_price_sheets(known, lines)).collect()}
        for region in sorted(before.keys() | now.keys()):
            old, new = (x[region].direction if region in x else None for x in (before, now))
            if old != new:
                want.append((last, region, old, new, now[region].change_pct if region in now else None))
        before = now
    every = lines.join(sheet_table, "sheet_id").select("file_path", "sheet_id", "received_at", "line_no", "cells")
    typed = cleaning.staged_from_deliveries(every).where("status = 'ok' and selling_price_vnd is not null")
    priced = typed.select("sheet_id", "date", "region", F.col("selling_price_vnd").alias("price"))
    assert rows(published_direction_changes(priced, sheet_table)) == sorted(want, key=str)
    assert len(want) > 4


@pytest.mark.parametrize("build", [
    like_for_like_index, feed_cost_at_sale, price_margin_report, lambda c: seasonal_price_index(like_for_like_index(c)),
    lambda c: price_quantile_rollup(daily_price_sketches(c)),
    lambda c: market_name_matches(market_names(c)), lambda c: price_level_breaks(like_for_like_index(c)),
])
def test_no_observations(spark, build):
    assert build(spark.createDataFrame([], CONFORMED)).count() == 0
