"""Order-insensitive comparison of a Spark result with a DuckDB result, floats to 1e-9 relative."""

import datetime
import math

import numpy as np
import pandas as pd


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, (float, np.floating)) and math.isnan(v)):
        return None
    if isinstance(v, (float, np.floating)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_value(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return str(v).replace(" 00:00:00", "")
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(v) for v in rec) for rec in pdf.itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def _sort_key(row):
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in row)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def mismatches(got: pd.DataFrame, want: pd.DataFrame, limit: int = 3):
    a, b = rows_of(got), rows_of(want)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    return bad[:limit]
