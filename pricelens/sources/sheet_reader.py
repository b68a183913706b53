"""Read sheet lines as a headed CSV file would be read: positional, nullable text columns.

Line 0 of each sheet is its header: its names are ignored and its cell count
is the sheet width.  Lines without cells are skipped.  A sheet with a line
longer than its header is rejected whole (the CSV reader would fail on it).
Cell ``i`` goes to layout column ``i``; cells from position 16 on go to the
``extras`` array.  Missing cells, cells beyond the width, empty cells and CSV
null tokens are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.text import null_na_token

# The fixed sheet layout: column names by cell position.
LAYOUT = (
    "blank", "date", "unit", "buying_price_vnd", "selling_price_vnd",
    "quantity_sold", "market", "region", "egg_type", "feed_cost_vnd",
    "buyer_type", "weather", "event_impact", "source", "notes", "extra",
)

READER_COLUMNS = ("sheet_id", "line_no") + LAYOUT + ("extras",)


def _cell(i: int | Column, width: Column) -> Column:
    c = F.get(F.col("cells"), i)
    idx = i if isinstance(i, Column) else F.lit(i)
    return F.when(idx < width, null_na_token(c))


def _extras(width: Column) -> Column:
    n = len(LAYOUT)
    return F.when(
        width > n,
        F.transform(F.sequence(F.lit(n), width - 1), lambda i: _cell(i, width)),
    ).otherwise(F.array().cast("array<string>"))


def sheet_lines_with_flags(deliveries: DataFrame, key: str = "sheet_id") -> DataFrame:
    """Every delivered line with its sheet's width and flags, before any line is removed.

    Adds ``width`` (cell count of line 0), ``n_cells``, ``is_data`` (a line
    after the header that has cells), ``first_data_line`` and
    ``overlong_sheet`` (some data line is longer than the header).  The three
    sheet aggregates share one window operator partitioned by sheet, which
    reuses the partitioning of :func:`latest_sheet_deliveries`.
    """
    sheet = Window.partitionBy(key)
    n_cells = F.size("cells")
    is_data = (F.col("line_no") > 0) & (n_cells > 0)
    facts = deliveries.select(
        "*",
        n_cells.alias("n_cells"),
        is_data.alias("is_data"),
        F.max(F.when(F.col("line_no") == 0, n_cells)).over(sheet).alias("width"),
        F.max(F.when(F.col("line_no") > 0, n_cells)).over(sheet).alias("_longest"),
        F.min(F.when(is_data, F.col("line_no"))).over(sheet).alias("first_data_line"),
    )
    overlong = F.coalesce(F.col("_longest") > F.col("width"), F.lit(False))
    return facts.withColumn("overlong_sheet", overlong).drop("_longest")


def positional_columns(flagged: DataFrame, keep: tuple[str, ...] = (), key: str = "sheet_id") -> DataFrame:
    """Project flagged lines onto the layout columns and ``extras``."""
    width = F.col("width")
    cols = [F.col(key), F.col("line_no")]
    cols += [_cell(i, width).alias(name) for i, name in enumerate(LAYOUT)]
    cols.append(_extras(width).alias("extras"))
    cols += [F.col(k) for k in keep]
    return flagged.select(*cols)


def read_sheet_lines(deliveries: DataFrame, key: str = "sheet_id") -> DataFrame:
    """Data lines of accepted sheets as positional, nullable text columns."""
    flagged = sheet_lines_with_flags(deliveries, key)
    kept = flagged.where(F.col("is_data") & ~F.col("overlong_sheet"))
    return positional_columns(kept, key=key)


def rejected_sheets(deliveries: DataFrame, key: str = "sheet_id") -> DataFrame:
    """Sheets with a line longer than their header, with their width and longest line."""
    flagged = sheet_lines_with_flags(deliveries, key).where(F.col("overlong_sheet"))
    return flagged.groupBy(key).agg(F.first("width").alias("width"), F.max("n_cells").alias("max_cells"))
