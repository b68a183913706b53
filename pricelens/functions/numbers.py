"""Locale-free decimal parsing of text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.text import strip_unicode

# An optional sign, digits with an optional fraction (or a fraction alone),
# then an optional exponent.  Thousands separators, suffixes such as 3490d,
# hexadecimal, infinity and NaN do not match.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_plain_decimal(c: Column) -> Column:
    """Double value of a plain decimal text, else null. Surrounding white space is ignored."""
    s = strip_unicode(c)
    v = F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))
    # A huge exponent overflows to infinity; such a text names no usable number.
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)
