"""Resolve re-delivered files to their latest delivery.

A file path can be delivered again; the later delivery (by ``received_at``,
then ``sheet_id``) replaces the earlier one as a whole.  Lines delivered
twice under the same ``(sheet_id, line_no)`` are identical copies and count
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_sheets(sheets: DataFrame) -> DataFrame:
    """One row per file_path: the sheet_id and received_at of its latest delivery.

    A grouped aggregate with map-side partial aggregation; the shuffle carries
    one small row per file path and map task.
    """
    latest = sheets.groupBy("file_path").agg(
        F.max(F.struct("received_at", "sheet_id")).alias("latest")
    )
    return latest.select(
        "file_path",
        F.col("latest.sheet_id").alias("sheet_id"),
        F.col("latest.received_at").alias("received_at"),
    )


def latest_sheet_deliveries(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of each file path's latest delivery, each (sheet_id, line_no) once.

    Lines are shuffled once, by ``sheet_id``; the de-duplication and every later
    per-sheet step (width, first data line, date format) reuse that partitioning.
    Lines of unknown sheets are dropped by the inner join.
    """
    return _lines_of(current_sheets(sheets), lines)


def replaced_deliveries(sheets: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of all deliveries that a later one of the same file has replaced, each once."""
    replaced = sheets.join(current_sheets(sheets), "sheet_id", "left_anti")
    return _lines_of(replaced.select("file_path", "sheet_id", "received_at"), lines)


def _lines_of(chosen: DataFrame, lines: DataFrame) -> DataFrame:
    # A shuffled hash join keeps the lines unsorted until the one sort by
    # (sheet_id, line_no) that the de-duplication and the sheet windows share;
    # the build side is one row per sheet of the partition.
    joined = lines.select("sheet_id", "line_no", "cells").join(chosen.hint("shuffle_hash"), "sheet_id", "inner")
    # Hash-partition by sheet alone: the de-duplication on (sheet_id, line_no)
    # and all per-sheet windows downstream are then satisfied without another shuffle.
    deduped = joined.repartition("sheet_id").dropDuplicates(["sheet_id", "line_no"])
    return deduped.select("file_path", "sheet_id", "received_at", "line_no", "cells")
