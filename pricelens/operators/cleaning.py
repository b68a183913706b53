"""Cleaning operators: raw sheet lines in, typed observations out.

The steps mirror how a sheet is read by hand: resolve re-deliveries, read
the lines positionally, drop an embedded second header row, parse dates with
one format per sheet, parse numbers without locale, normalize text, and
decide once for the whole table whether prices are in thousands of VND.

All per-sheet work (width, first data line, first date) uses window
aggregates partitioned by ``sheet_id``.  Sheets are bounded units of work, so
no window partition grows with the table, and the lines are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricelens.session import workspace
from pricelens.functions.dates import guess_format, parse_by_format_column
from pricelens.functions.numbers import PLAIN_DECIMAL
from pricelens.functions.text import TEXT_NULL_WORDS, null_na_token, strip_unicode
from pricelens.sources.deliveries import latest_sheet_deliveries
from pricelens.sources.sheet_reader import LAYOUT, positional_columns, sheet_lines_with_flags

# Substrings that mark a first data row as a second header row (tested on the
# lower-cased cells).
HEADER_TOKENS = ("date", "region", "selling", "market", "egg")

NUMERIC_COLUMNS = ("selling_price_vnd", "feed_cost_vnd", "quantity_sold", "buying_price_vnd")
TEXT_COLUMNS = ("market", "region", "egg_type", "buyer_type", "weather", "event_impact", "unit")
DEFAULT_EGG_TYPE = "General egg prices"

# A table whose median selling price is below this is priced in thousands of VND.
KVND_MEDIAN_THRESHOLD = 100.0
KVND_FACTOR = 1000.0

OBSERVATION_COLUMNS = (
    "sheet_id", "line_no", "blank", "date", "unit", "buying_price_vnd", "selling_price_vnd",
    "quantity_sold", "market", "region", "egg_type", "feed_cost_vnd", "buyer_type", "weather",
    "event_impact", "source", "notes", "extra", "extras", "price_vnd",
)


def _all_cells(df: DataFrame) -> Column:
    return F.concat(F.array(*[F.col(c) for c in LAYOUT]), F.col("extras"))


def header_token(cells: Column, tokens: tuple[str, ...] = HEADER_TOKENS) -> Column:
    """The first token found in any non-null cell (lower-cased), or null."""
    out = F.lit(None).cast("string")
    for tok in reversed(tokens):
        hit = F.exists(cells, lambda c: F.coalesce(F.lower(c).contains(tok), F.lit(False)))
        out = F.when(hit, F.lit(tok)).otherwise(out)
    return out


def mark_embedded_header(rows: DataFrame, tokens: tuple[str, ...] = HEADER_TOKENS) -> DataFrame:
    """Add ``header_token`` and ``is_embedded_header`` to reader rows.

    Only each sheet's first data row (smallest line_no) is tested.  An empty
    ``tokens`` turns the test off.
    """
    first = F.col("line_no") == F.min("line_no").over(Window.partitionBy("sheet_id"))
    tok = header_token(_all_cells(rows), tokens) if tokens else F.lit(None).cast("string")
    return (
        rows.withColumn("header_token", F.when(first, tok))
        .withColumn("is_embedded_header", F.col("header_token").isNotNull())
    )


def drop_embedded_header(rows: DataFrame, tokens: tuple[str, ...] = HEADER_TOKENS) -> DataFrame:
    """Drop a sheet's first data row when it looks like a second header row."""
    return mark_embedded_header(rows, tokens).where(~F.col("is_embedded_header")).select(*rows.columns)


def with_date_format(rows: DataFrame, cell: str, fmt: str | None = None) -> DataFrame:
    """Add ``date_format``, guessed from each sheet's first line with a date in column ``cell``, unless given.

    Only that one line is tried against the candidate formats; the answer is
    then spread over the sheet.
    """
    if fmt is not None:
        return rows.withColumn("date_format", F.lit(fmt))
    sheet = Window.partitionBy("sheet_id")
    first_dated = F.min(F.when(F.col(cell).isNotNull(), F.col("line_no"))).over(sheet)
    guess = F.when(F.col("line_no") == F.col("_first_dated"), guess_format(F.col(cell)))
    return (
        rows.withColumn("_first_dated", first_dated)
        .withColumn("_guess", guess)
        .withColumn("date_format", F.max("_guess").over(sheet))
        .drop("_first_dated", "_guess")
    )


def with_sheet_dates(rows: DataFrame, fmt: str | None = None) -> DataFrame:
    """Add ``date_text``, ``date_format`` and parsed ``date`` (timestamp_ntz).

    The format is guessed per sheet from its first non-null date text, unless
    ``fmt`` is given.  Values that do not fit the format become null; a sheet
    whose first date fits no candidate parses each value on its own.
    """
    return (
        with_date_format(rows, "date", fmt)
        .withColumnRenamed("date", "date_text")
        .withColumn("date", parse_by_format_column(F.col("date_text"), F.col("date_format")))
    )


def parse_sheet_dates(rows: DataFrame) -> DataFrame:
    return with_sheet_dates(rows).select("sheet_id", "line_no", "date_text", "date_format", "date")


def parse_numeric_cells(rows: DataFrame) -> DataFrame:
    cols = ("buying_price_vnd", "selling_price_vnd", "quantity_sold", "feed_cost_vnd")
    trimmed = rows.select("sheet_id", "line_no", *[strip_unicode(F.col(c)).alias(c) for c in cols])
    cast = trimmed.select("sheet_id", "line_no", *[
        F.when(F.col(c).rlike(PLAIN_DECIMAL), F.col(c).try_cast("double")).alias(c) for c in cols])
    return cast.select("sheet_id", "line_no", *[
        F.when(F.abs(F.col(c)) < F.lit(float("inf")), F.col(c)).alias(c) for c in cols])


def normalize_text_cells(rows: DataFrame) -> DataFrame:
    cols = ("unit", "market", "region", "egg_type", "buyer_type", "weather", "event_impact")
    trimmed = rows.select("sheet_id", "line_no", *[strip_unicode(F.col(c)).alias(c) for c in cols])
    out = []
    for c in cols:
        value = F.when(~F.lower(F.col(c)).isin(*TEXT_NULL_WORDS), F.col(c))
        if c == "egg_type":
            value = F.coalesce(value, F.lit(DEFAULT_EGG_TYPE))
        out.append(value.alias(c))
    return trimmed.select("sheet_id", "line_no", *out)


def staged_lines(sheets: DataFrame, lines: DataFrame, tokens: tuple[str, ...] = HEADER_TOKENS,
                 fmt: str | None = None) -> DataFrame:
    """Every non-blank line of every current sheet, with its fate and parsed values.

    ``status`` is ``header`` (line 0), ``overlong_sheet``, ``embedded_header``
    or ``ok``.  Rows with status ``ok`` carry the typed values (prices not yet
    scaled).  This is the one shared intermediate of the cleaning job, its
    quarantine and its load report; rows that give no observation keep their
    raw ``cells``, and all rows keep ``raw_price`` (the selling-price cell as
    written), ``file_path``, ``received_at`` and the sheet ``width``.
    """
    return staged_from_deliveries(latest_sheet_deliveries(sheets, lines), tokens, fmt)


def _marked(flagged: DataFrame, tokens: tuple[str, ...]) -> DataFrame:
    """Add ``raw_price``, ``header_token``, ``status`` and ``_date_cell`` to lines with sheet facts."""
    flagged = flagged.where(F.col("is_data") | (F.col("line_no") == 0)).withColumn(
        "raw_price", F.get(F.col("cells"), 4))
    candidate = (F.col("line_no") > 0) & ~F.col("overlong_sheet")
    first_row = F.col("line_no") == F.col("first_data_line")
    # Cells beyond the width only occur in rejected sheets, and no null token
    # contains a header word, so the raw cells give the same test as the read columns.
    tok = header_token(F.col("cells"), tokens) if tokens else F.lit(None).cast("string")
    status = (
        F.when(F.col("line_no") == 0, F.lit("header"))
        .when(F.col("overlong_sheet"), F.lit("overlong_sheet"))
        .when(F.col("header_token").isNotNull(), F.lit("embedded_header"))
        .otherwise(F.lit("ok"))
    )
    date_cell = F.when(F.col("width") > 1, null_na_token(F.get(F.col("cells"), 1)))
    return (
        flagged.withColumn("header_token", F.when(candidate & first_row, tok))
        .withColumn("status", status)
        .withColumn("_date_cell", F.when(F.col("status") == "ok", date_cell))
    )


_KEEP = ("file_path", "received_at", "cells", "raw_price", "width", "overlong_sheet")


def staged_from_deliveries(deliveries: DataFrame, tokens: tuple[str, ...] = HEADER_TOKENS,
                           fmt: str | None = None) -> DataFrame:
    """:func:`staged_lines` for lines already resolved to current deliveries (partitioned by sheet).

    One pass: every per-sheet fact (width, over-long line, first data row,
    first date text) is a window aggregate over the narrow raw lines, all on
    the same ``sheet_id`` partitioning, so the lines are shuffled and sorted
    once; the wide positional and typed columns are projected after the
    windows, and each line's fate is a ``status`` column instead of a branch
    of the plan.
    """
    marked = with_date_format(_marked(sheet_lines_with_flags(deliveries), tokens), "_date_cell", fmt)
    marked = marked.withColumn("date_format", F.when(F.col("status") == "ok", F.col("date_format")))
    rows = positional_columns(marked, keep=_KEEP + ("header_token", "status", "date_format"))
    return _typed_columns(rows, _KEEP)


def _typed_columns(rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Parse dates, numbers and text in three projections.

    Each step reads the previous step's columns by name, so Spark does not
    inline (and re-evaluate) a trimmed or parsed value in every place it is
    used; the trim, pattern test and cast run once per cell.
    """
    trimmed_cols = NUMERIC_COLUMNS + TEXT_COLUMNS
    step1 = rows.select("*", *[strip_unicode(F.col(c)).alias(f"_s_{c}") for c in trimmed_cols])
    step2 = step1.select("*", *[
        F.when(F.col(f"_s_{c}").rlike(PLAIN_DECIMAL), F.col(f"_s_{c}").try_cast("double")).alias(f"_v_{c}")
        for c in NUMERIC_COLUMNS
    ])
    ok = F.col("status") == "ok"
    out = [F.col("sheet_id"), F.col("line_no"), F.col("blank"),
           F.when(ok, parse_by_format_column(F.col("date"), F.col("date_format"))).alias("date")]
    for c in LAYOUT[2:]:
        if c in NUMERIC_COLUMNS:
            v = F.col(f"_v_{c}")
            out.append(F.when(ok & (F.abs(v) < F.lit(float("inf"))), v).alias(c))
        elif c in TEXT_COLUMNS:
            t = F.col(f"_s_{c}")
            value = F.when(~F.lower(t).isin(*TEXT_NULL_WORDS), t)
            if c == "egg_type":
                value = F.coalesce(value, F.lit(DEFAULT_EGG_TYPE))
            out.append(F.when(ok, value).alias(c))
        else:
            out.append(F.col(c))
    # The raw cells are kept only where the quarantine may need them (lines that give no observation).
    no_obs = ~ok | F.col("_v_selling_price_vnd").isNull() | ~(F.abs(F.col("_v_selling_price_vnd")) < F.lit(float("inf")))
    kept = [F.when(no_obs, F.col("cells")).alias("cells") if k == "cells" else F.col(k) for k in keep]
    out += [F.col("extras"), F.col("date").alias("date_text"), "date_format", *kept, "header_token", "status"]
    return step2.select(*out)


def scale_counts(grouped: GroupedData) -> DataFrame:
    """What decides whether a group's median price is below the threshold, without sorting (see :func:`scale_choice`)."""
    x = F.col("selling_price_vnd")
    below = x < F.lit(KVND_MEDIAN_THRESHOLD)
    return grouped.agg(
        F.count(x).alias("n_prices"),
        F.count(F.when(below, x)).alias("n_below"),
        F.max(F.when(below, x)).alias("lo"),
        F.min(F.when(~below, x)).alias("hi"),
    )


def scale_choice(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact test of "median below threshold" for each row of :func:`scale_counts`.

    With n non-null values, k of them below the threshold, lo the largest of
    those and hi the smallest of the rest, the median is below the threshold
    exactly when 2k > n, or 2k = n and (lo + hi) / 2 < threshold.  All four are
    plain aggregates, so the decision costs one partial aggregation per task,
    and the counts of parts add up to those of the whole.
    """
    two_k = F.col("n_below") * 2
    scaled = F.when(
        F.col("n_prices") > 0,
        (two_k > F.col("n_prices"))
        | ((two_k == F.col("n_prices")) & ((F.col("lo") + F.col("hi")) / 2 < F.lit(KVND_MEDIAN_THRESHOLD))),
    )
    return counts.select(
        *keys, "n_prices", scaled.alias("scaled"),
        F.when(scaled, F.lit(KVND_FACTOR)).when(~scaled, F.lit(1.0)).alias("factor"),
    )


def scale_decision_stats(prices: DataFrame) -> DataFrame:
    """The table-wide decision: one row."""
    return scale_choice(scale_counts(prices.groupBy()))


def scaled_observations(typed: DataFrame, factor: Column) -> DataFrame:
    """Apply the table-wide factor, drop unpriced rows and keep the observation columns."""
    price = F.col("selling_price_vnd") * factor
    return (
        typed.withColumn("price_vnd", price)
        .where(F.col("price_vnd").isNotNull())
        .select(*OBSERVATION_COLUMNS)
    )


def clean_price_sheets(sheets: DataFrame, lines: DataFrame, tokens: tuple[str, ...] = HEADER_TOKENS,
                       fmt: str | None = None) -> DataFrame:
    """Observations: one typed, priced row per kept line of a current sheet.

    The staged lines are checkpointed to the session's checkpoint folder
    (reliable storage), which both avoids computing them twice (once for the
    scale decision, once for the rows) and hands later reports a short plan.
    The cleaning job in :mod:`pricelens.plans.cleaning_job` writes them as a
    table instead.
    """
    workspace(sheets.sparkSession)
    staged = staged_lines(sheets, lines, tokens, fmt).checkpoint()
    typed = staged.where(F.col("status") == "ok")
    factor = scale_decision_stats(typed).select("factor").scalar()
    return scaled_observations(typed, factor)
