"""Date parsing with a per-sheet guessed format, and Monday-to-Sunday week labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate date formats, tried in this order: ISO date, ISO date and time,
# month first, day first, and day-abbreviated month-year.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "dd-MMM-yyyy",
)


def parse_with_format(text: Column, fmt: str) -> Column:
    """Timestamp without time zone for a text in exactly this format, else null.

    Spark's parser is strict: the whole text must match and name a real
    calendar date.  No time zone takes part, so a clock change never moves a date.
    """
    if "HH" not in fmt:
        return F.try_to_date(text, fmt).cast("timestamp_ntz")
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(f"{fmt} Z"))
    seconds = F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + seconds


def _could_match(text: Column, fmt: str) -> Column:
    """A cheap necessary condition for ``fmt`` to parse ``text``: its separators are present.

    It only lets the parser skip formats that cannot fit, so results are the
    same as trying every format.
    """
    if ":" in fmt:
        return text.contains(":")
    if "/" in fmt:
        return text.contains("/")
    if "MMM" in fmt:
        return text.rlike("[A-Za-z]")
    return text.contains("-") & ~text.contains(":")


def _try_format(text: Column, fmt: str) -> Column:
    return F.when(_could_match(text, fmt), parse_with_format(text, fmt))


def guess_format(text: Column) -> Column:
    """The first candidate format that parses the text, or null."""
    out = F.lit(None).cast("string")
    for fmt in reversed(DATE_FORMATS):
        out = F.when(_try_format(text, fmt).isNotNull(), F.lit(fmt)).otherwise(out)
    return out


def parse_any_format(text: Column) -> Column:
    """Parse with the first candidate format that fits this value alone."""
    return F.coalesce(*[_try_format(text, fmt) for fmt in DATE_FORMATS])


def parse_by_format_column(text: Column, fmt: Column) -> Column:
    """Parse with the format named in a column; a null format tries each candidate."""
    out = parse_any_format(text)
    for f in reversed(DATE_FORMATS):
        out = F.when(fmt == F.lit(f), parse_with_format(text, f)).otherwise(out)
    return out


def week_end(ts: Column) -> Column:
    """The Sunday on or after the calendar date, so all of Sunday ends its week."""
    return F.next_day(F.date_sub(F.to_date(ts), 1), "Sun")
