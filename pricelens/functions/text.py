"""Text cell handling: CSV null tokens, Unicode trimming, text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts a CSV reader treats as missing (the pandas read_csv defaults),
# plus the empty string.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Values that the text normalization turns into null after trimming,
# compared case-insensitively.
TEXT_NULL_WORDS = ("nan", "none", "")

_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column) -> Column:
    """Remove Unicode white space (spaces, tabs, no-break spaces) at both ends."""
    return F.regexp_replace(c, _UNICODE_EDGE_SPACE, "")


def null_na_token(c: Column) -> Column:
    """Null a cell that is empty or exactly one of the CSV null tokens."""
    return F.when(~c.isin(*NA_TOKENS), c)


def normalize_text(c: Column) -> Column:
    """Trim, then null empty and nan/none values in any letter case. Case is kept."""
    s = strip_unicode(c)
    return F.when(~F.lower(s).isin(*TEXT_NULL_WORDS), s)
