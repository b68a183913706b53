"""Column expressions shared by the operators (all JVM-side built-ins)."""

from pricelens.functions.text import NA_TOKENS, strip_unicode, null_na_token, normalize_text
from pricelens.functions.numbers import parse_plain_decimal
from pricelens.functions.dates import DATE_FORMATS, parse_with_format, parse_any_format, guess_format, week_end
from pricelens.functions.labels import (
    pct_change, direction_label, volatility_label,
    DIRECTION_UP, DIRECTION_DOWN, DIRECTION_SIDEWAYS, DIRECTION_NOT_ENOUGH,
    LEVEL_STABLE, LEVEL_MODERATE, LEVEL_RISKY, LEVEL_NOT_ENOUGH,
)

__all__ = [
    "NA_TOKENS", "strip_unicode", "null_na_token", "normalize_text", "parse_plain_decimal",
    "DATE_FORMATS", "parse_with_format", "parse_any_format", "guess_format", "week_end",
    "pct_change", "direction_label", "volatility_label",
    "DIRECTION_UP", "DIRECTION_DOWN", "DIRECTION_SIDEWAYS", "DIRECTION_NOT_ENOUGH",
    "LEVEL_STABLE", "LEVEL_MODERATE", "LEVEL_RISKY", "LEVEL_NOT_ENOUGH",
]
