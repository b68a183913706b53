"""The analysis table: observations in one price unit and with one spelling per name.

The dashboard's table keeps what reporters wrote.  For analysis, each sheet's own
prices decide its unit, and names that differ only in letter case, white space or the
way accents are stored become one name, spelled as most observations spell it.

Spellings are settled on the distinct texts with their counts, so the work on text
doesn't grow with the observations.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.cleaning import DEFAULT_EGG_TYPE, scale_choice, scale_counts

NAMES = ("region", "market", "egg_type")
HAS_NAME = r"[\p{L}\p{N}]"


def folded(text: str) -> str:
    """Small letters with composed accents: equal for texts that differ only in those."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).lower())


def _all_folded(texts: pd.Series) -> pd.Series:
    return texts.map(folded, na_action="ignore")


def fold_name(name: Column) -> Column:
    """What a name is compared by: white space, letter case and stored accents don't count."""
    return F.pandas_udf(_all_folded, "string")(F.regexp_replace(name, r"(?U)\s+", " "))


def name_counts(obs: DataFrame, names: tuple[str, ...] = NAMES) -> DataFrame:
    """``name, text, n, folded``: every text of the name columns, its rows, and what it is compared by.

    Texts without a letter or digit name nothing and are left out.
    """
    texts = F.explode(F.create_map(*[x for n in names for x in (F.lit(n), F.col(n))])).alias("name", "text")
    counts = obs.groupBy(*names).count().select("count", texts).groupBy("name", "text").agg(F.sum("count").alias("n"))
    return counts.where(F.col("text").rlike(HAS_NAME)).withColumn("folded", fold_name(F.col("text")))


def spellings(obs: DataFrame) -> DataFrame:
    """``name, text, spelling``: for each text of each name column, the spelling that replaces it.

    The commonest spelling wins, then the smallest text.  The default egg type
    always wins over its variants.
    """
    named = name_counts(obs)
    best = named.groupBy("name", "folded").agg(F.min(F.struct(-F.col("n"), "text")).getField("text").alias("spelling"))
    default = (F.col("name") == "egg_type") & (F.col("folded") == folded(DEFAULT_EGG_TYPE))
    return named.join(best, ["name", "folded"]).select(
        "name", "text", F.when(default, F.lit(DEFAULT_EGG_TYPE)).otherwise(F.col("spelling")).alias("spelling"))


def sheet_factors(obs: DataFrame) -> DataFrame:
    """``sheet_id, factor``: 1000 where a sheet's own median selling price is below 100, else 1."""
    return scale_choice(scale_counts(obs.groupBy("sheet_id")), keys=("sheet_id",)).select("sheet_id", "factor")


def conform_observations(obs: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per observation, in VND by its sheet's own unit and with the names of ``texts`` (see :func:`spellings`).

    Hand in ``texts`` as a written table: Spark then knows its size and sends
    it to all tasks where it is small, so a name that most rows share does no harm.
    """
    out = obs.join(sheet_factors(obs), "sheet_id")
    for name in NAMES:
        known = texts.where(F.col("name") == name).select(F.col("text").alias(name), F.col("spelling").alias(f"_{name}"))
        out = out.join(known, name, "left")
    vnd = {"price_vnd": "selling_price_vnd", "buying_vnd": "buying_price_vnd", "feed_vnd": "feed_cost_vnd"}
    return out.select(
        "sheet_id", "line_no", "date",
        F.col("_market").alias("market"),
        F.col("_region").alias("region"),
        F.coalesce("_egg_type", F.lit(DEFAULT_EGG_TYPE)).alias("egg_type"),
        *[(F.col(source) * F.col("factor")).alias(name) for name, source in vnd.items()],
        "quantity_sold",
    )
