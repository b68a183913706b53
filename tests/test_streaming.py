"""Deliveries loaded batch by batch: contents after each batch, stops, restarts and time zones."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pricelens.operators.cleaning import clean_price_sheets
from pricelens.sources.tables import load_price_tables
from pricelens.streaming.loads import late_lines


def contents(df):
    return sorted(tuple(r) for r in df.select("sheet_id", "line_no", "price_vnd").collect())


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return load_price_tables(spark, sf_small)


@pytest.fixture(scope="module")
def expected(tables):
    return contents(clean_price_sheets(tables.sheets, tables.lines))


@pytest.fixture(scope="module")
def cutoffs(tables):
    received = sorted(r[0] for r in tables.sheets.select("received_at").collect())
    return [received[len(received) // 3], received[2 * len(received) // 3], received[-1]]


def test_late_lines_by_hand(spark):
    day = [dt.datetime(2024, 5, d) for d in range(1, 31)]
    # Sheet 2 replaced nothing but brought the latest date; sheet 9 came with it, later by id.
    arrivals = spark.createDataFrame(
        [(1, day[9], day[4]), (2, day[10], day[20]), (9, day[10], None), (3, day[11], day[25])],
        "sheet_id bigint, received_at timestamp_ntz, max_date timestamp_ntz")
    obs = spark.createDataFrame(
        [(1, 1, day[0]), (9, 1, day[5]), (9, 2, day[6]), (3, 1, day[5]), (3, 2, None)],
        "sheet_id bigint, line_no int, date timestamp_ntz")
    got = {tuple(r)[:4] for r in late_lines(arrivals, obs, 14).collect()}
    assert got == {(9, 1, day[5], day[6]), (3, 1, day[5], day[6])}
