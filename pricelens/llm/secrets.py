"""Credentials in text, told apart by how many owners share them.

A value that many owners publish is an example from some manual; a value that
only one or two owners have looks live.  Candidates are found by pattern, their
hashes are counted over the whole corpus by distinct repository and owner, and
the counts come back to every place where the value stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import keep
from pricelens.llm.text import let, whole

#: Random-looking letters and digits, perhaps behind a short prefix such as ``sk_live_``: capitals, small letters and
#: two digits, but no run of small letters as words have, and no part of an address, a path or a dashed id.
BARE = (
    r"(?<![A-Za-z0-9+/_.:%@=&?#~-])(?:[a-z]{2,6}[_-]){0,3}"
    r"(?=(?:[A-Za-z]*[0-9]){2})(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])(?![A-Za-z0-9]*[a-z]{7})"
    r"[A-Za-z0-9]{24,}+(?![+/_.:%@=&?#~-]+[A-Za-z0-9])"
)
#: Kinds in the order in which spans with one start are listed: pattern, group that
#: holds the value, and the least length of that group.
KINDS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    # A bare value without a keyword; it counts as a secret only while few owners have it.
    ("bare", BARE, 0, 24),
)
BASE_KINDS = tuple(k[0] for k in KINDS[:3])
#: Values of this many distinct owners or more are widely copied examples.
EXAMPLE_OWNERS = 5

SPAN = "array<struct<start:int, rank:int, end:int, kind:string, value:string>>"


def find_spans(text: Column, rank: int) -> Column:
    """All matches of one kind, left to right, with code point positions, end exclusive."""
    kind, pattern, group, least = KINDS[rank]

    def located(hits: Column, values: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), lambda x: F.length(x))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def step(acc: Column, hit: Column) -> Column:
            begin = acc["at"] + hit["gap"]
            end = begin + F.length(hit["text"])
            span = F.struct(
                begin.alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                hit["value"].alias("value"),
            )
            fits = F.length(hit["value"]) >= least
            return F.struct(
                end.alias("at"),
                F.when(fits, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"),
            )

        hit_list = F.transform(
            hits, lambda h, i: F.struct(h.alias("text"), F.get(values, i).alias("value"), F.get(gaps, i).alias("gap"))
        )
        return F.aggregate(hit_list, start, step)["spans"]

    found = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda hits: let(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits,
            lambda values: located(hits, values),
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def owner_counts(found: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every candidate value, by its hash."""
    one_each = (
        found.select(F.explode("spans.value").alias("value"), "repository", "owner")
        .select(F.sha2("value", 256).alias("value_hash"), "repository", "owner")
        .distinct()
    )
    per_owner = one_each.groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    return per_owner.groupBy("value_hash").agg(
        F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def scan_secrets(
    docs: DataFrame, repository: Column | str = "source", owner: Column | str = "source", text: str = "text"
) -> DataFrame:
    """Every secret of every document, as ``doc_id, spans``.

    A span has start, end, kind, value, n_repositories, n_owners and widely_copied.
    Spans of the three base kinds always stay; a bare value without a keyword is
    added only if it is no part of another span and fewer than EXAMPLE_OWNERS owners
    have it.  There is one row for each distinct (doc_id, text) with a secret; rows
    that repeat share it.  A missing text has no spans; a missing owner counts as one
    owner.  A value that stands in a third of all rows is reduced to one row per
    owner within each task before it is shuffled.
    """
    body = whole(text)
    named = docs.select(
        "doc_id",
        F.coalesce(F.col(repository) if isinstance(repository, str) else repository, F.lit("")).alias("repository"),
        F.coalesce(F.col(owner) if isinstance(owner, str) else owner, F.lit("")).alias("owner"),
        body.alias("text"),
    )
    spans = F.array_sort(F.concat(*(find_spans(F.col("text"), rank) for rank in range(len(KINDS)))))
    found = keep(
        named.select("doc_id", F.xxhash64("text").alias("text_key"), "repository", "owner", spans.alias("spans")).where(
            F.size("spans") > 0
        ),
        "secret-spans",
    )
    judged = (
        found.select("doc_id", "text_key", F.explode(F.array_distinct("spans")).alias("span"))
        .distinct()
        .withColumn("value_hash", F.sha2("span.value", 256))
        .join(owner_counts(found), "value_hash")
        .select(
            "doc_id",
            "text_key",
            F.struct(
                "span.start",
                "span.rank",
                "span.end",
                "span.kind",
                "span.value",
                "n_repositories",
                "n_owners",
                (F.col("n_owners") >= EXAMPLE_OWNERS).alias("widely_copied"),
            ).alias("span"),
        )
    )

    def stays(spans: Column) -> Column:
        base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
        return let(
            base,
            lambda known: F.filter(
                spans,
                lambda s: s["kind"].isin(*BASE_KINDS)
                | (
                    ~s["widely_copied"]
                    & ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                ),
            ),
        )

    return (
        judged.groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_list("span")).alias("spans"))
        .withColumn("spans", stays(F.col("spans")))
        .where(F.size("spans") > 0)
    )


def with_secrets(docs: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their ``spans``; an empty array where nothing was found."""
    # The input's columns wait in one, so that none of their names can clash.
    left = docs.drop("spans").select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64(whole(text)).alias("key"))
    right = found.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "spans")
    here = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("key") == F.col("found_key"))
    none = F.array().cast(right.schema["spans"].dataType)
    return left.join(right, here, "left").select("row.*", F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame, found: DataFrame, text: str = "text") -> DataFrame:
    """Replaces every secret in the text, live-looking ones by ``[SECRET]`` and examples by ``[EXAMPLE]``."""

    def step(acc: Column, s: Column) -> Column:
        mark = F.when(s["widely_copied"], "[EXAMPLE]").otherwise("[SECRET]")
        before = F.substr(F.col(text), acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], before, mark)).otherwise(acc["out"]).alias("out"),
        )

    clean = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        step,
        lambda acc: F.concat(acc["out"], F.substr(F.col(text), acc["at"] + 1)),
    )
    joined = with_secrets(docs, found, text)
    return joined.withColumn(text, F.when(F.size("spans") > 0, clean).otherwise(F.col(text))).drop("spans")
