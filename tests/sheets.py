"""Helpers that turn small hand-written CSV sheets into the two raw tables."""

import csv
import datetime as dt
import io

SHEETS_SCHEMA = "sheet_id bigint, file_path string, received_at timestamp_ntz, uploader string, source_kind string"
LINES_SCHEMA = "sheet_id bigint, line_no int, cells array<string>"


def tables_from_csv(spark, sheets):
    """``sheets`` is a list of (sheet_id, file_path, received_at, csv_text)."""
    sheet_rows, line_rows = [], []
    for sheet_id, path, received, text in sheets:
        sheet_rows.append((sheet_id, path, received, None, "survey"))
        for i, cells in enumerate(csv.reader(io.StringIO(text.strip("\n")))):
            line_rows.append((sheet_id, i, cells))
    return (spark.createDataFrame(sheet_rows, SHEETS_SCHEMA), spark.createDataFrame(line_rows, LINES_SCHEMA))


T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
