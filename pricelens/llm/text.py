"""Column expressions on text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"


def whole(text: Column | str) -> Column:
    """The text itself; a missing text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """The text's words: what lies between ASCII white space."""
    return F.array_remove(F.split(text, SPACE_CLASS + "+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row.

    A plain column that a lambda function refers to would be computed again for
    every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
