"""Signal arithmetic and the exact label texts shown on the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Direction labels: an arrow, a space and the word.
DIRECTION_UP = "↑ Up"
DIRECTION_DOWN = "↓ Down"
DIRECTION_SIDEWAYS = "→ Sideways"
DIRECTION_NOT_ENOUGH = "→ Not enough data"

# Volatility levels.
LEVEL_STABLE = "Stable"
LEVEL_MODERATE = "Moderate"
LEVEL_RISKY = "Risky"
LEVEL_NOT_ENOUGH = "Not enough data"

# A change beyond this many percent either way is a move; within it, sideways.
DIRECTION_BAND_PCT = 1.0


def pct_change(prev: Column, last: Column) -> Column:
    """(last - prev) / prev * 100 in that order; null when a side is null or prev is 0."""
    return F.when(prev != 0, (last - prev) / prev * F.lit(100.0))


def direction_label(pct: Column, band: float = DIRECTION_BAND_PCT) -> Column:
    return (
        F.when(pct.isNull(), F.lit(DIRECTION_NOT_ENOUGH))
        .when(pct > band, F.lit(DIRECTION_UP))
        .when(pct < -band, F.lit(DIRECTION_DOWN))
        .otherwise(F.lit(DIRECTION_SIDEWAYS))
    )


def volatility_label(std: Column, q1: Column, q2: Column) -> Column:
    return (
        F.when(std.isNull(), F.lit(LEVEL_NOT_ENOUGH))
        .when(std <= q1, F.lit(LEVEL_STABLE))
        .when(std <= q2, F.lit(LEVEL_MODERATE))
        .otherwise(F.lit(LEVEL_RISKY))
    )
