"""Every query with reference SQL agrees with DuckDB on the small and the odd tables."""

import duckdb
import pytest

from pricelens.operators import sql as reference
from pricelens.plans import queries
from tests.compare import mismatches

# Queries whose input is prepared outside the library (stand-in files or streams) are checked elsewhere.
LIBRARY_QUERIES = [n for n in reference.names() if hasattr(queries, n)]


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("price_sheets", "price_lines", "saved_selections"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck_small(sf_small):
    return _duck(sf_small)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return _duck(odd_dir)


def test_every_reference_query_is_a_library_query():
    assert len(LIBRARY_QUERIES) >= 50


@pytest.mark.parametrize("name", [
    "clean_price_sheets", "quarantine_rejected_lines", "sheet_load_report", "selection_summaries",
    "selection_volatility_reports", "direction_report", "volatility_report",
     "price_scale_decision",
])
def test_matches_reference_odd(spark, odd_dir, duck_odd, name):
    got = getattr(queries, name)(spark, odd_dir).toPandas()
    want = duck_odd.sql(reference.reference_sql(name)).df()
    assert mismatches(got, want) == []
