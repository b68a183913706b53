"""Suggestions for misspelled market names: a distance join that never compares all names.

Two names match when a fifth of the shorter one's characters, at most, would have to
change.  Such names share most of their two-character pieces.  If a name's pieces are
put in order of rarity, at least one of the first few is then also among the first few
of any match, so names only meet on rare pieces, not on ones like "market" that all share.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A match may have one changed character for so many characters of the shorter name.
CHARACTERS_PER_CHANGE = 5
PIECE = 2


def bare(text: str) -> str:
    """Small letters without accents or other marks; đ counts as d."""
    letters = (c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
    return unicodedata.normalize("NFC", "".join(letters)).replace("đ", "d")


def _all_bare(texts: pd.Series) -> pd.Series:
    return texts.map(bare)


def rare_pieces(names: DataFrame) -> DataFrame:
    """``piece`` and the columns of ``names``: each name's rarest pieces, enough to meet every match.

    A repeated piece counts with its number, so that it must be repeated in a
    match, too.  With k changes at most, 2 k pieces can differ; one more must be shared.
    """
    text = F.concat(F.lit("\u0002"), F.col("form"))
    at = F.sequence(F.lit(1), F.length("form"))
    pieces = names.select("*", F.explode(F.transform(at, lambda i: F.substring(text, i, F.lit(PIECE)))).alias("_text"))
    numbered = pieces.withColumn("_n", F.row_number().over(Window.partitionBy("market", "_text").orderBy(F.lit(1))))
    named = numbered.select("*", F.struct("digits", "_text", "_n").alias("piece"))
    counts = named.groupBy("piece").agg(F.count("*").alias("_seen"))
    rarity = Window.partitionBy("market").orderBy("_seen", "piece")
    changes = F.floor(F.length("form") / CHARACTERS_PER_CHANGE)
    return named.join(counts, "piece").withColumn("_place", F.row_number().over(rarity)).where(
        F.col("_place") <= PIECE * changes + 1).select("piece", *names.columns)


def market_names(conformed: DataFrame) -> DataFrame:
    """``market, n_rows, form, digits``: every market name with what it is compared by."""
    counts = conformed.where(F.col("market").isNotNull()).groupBy("market").agg(F.count("*").alias("n_rows"))
    forms = counts.withColumn("form", F.pandas_udf(_all_bare, "string")("market"))
    return forms.withColumn("digits", F.regexp_replace("form", r"\P{Nd}", ""))


def _commoner(a: str, b: str) -> Column:
    return (F.col(f"{a}.n_rows") > F.col(f"{b}.n_rows")) | (
        (F.col(f"{a}.n_rows") == F.col(f"{b}.n_rows")) & (F.col(f"{a}.market") < F.col(f"{b}.market")))


def market_name_matches(names: DataFrame) -> DataFrame:
    """One row per name that is close to a commoner one, with the closest, then commonest of those.

    Names with different digits never match.  ``names`` are those of :func:`market_names`.
    """
    pieces = rare_pieces(names)
    close = (
        pieces.alias("a").join(pieces.alias("b"), "piece").where(_commoner("b", "a"))
        .select("a.market", "a.form", "a.n_rows", F.col("b.market").alias("suggested_market"),
                F.col("b.form").alias("_form"), F.col("b.n_rows").alias("suggested_rows"))
        .dropDuplicates(["market", "suggested_market"])
        .withColumn("distance", F.levenshtein("form", "_form"))
        .where(CHARACTERS_PER_CHANGE * F.col("distance") <= F.least(F.length("form"), F.length("_form")))
    )
    order = Window.partitionBy("market").orderBy("distance", F.col("suggested_rows").desc(), "suggested_market")
    return close.withColumn("_place", F.row_number().over(order)).where("_place = 1").select(
        "market", "suggested_market", "distance", "n_rows", "suggested_rows")
