"""Connected components of a graph by alternating stars, entirely in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import keep


def stars(edges: DataFrame, large: bool) -> DataFrame:
    """Links the neighbours of every node to the least of them, the node included.

    A large star moves the neighbours above the node, a small star the others.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    joined = both.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if large else joined
    out = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not large:
        out = out.unionAll(least.select("a", F.col("low").alias("b")))
    return out.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node that every linked node can reach.

    ``links`` has two long columns.  Nodes without a link to another are left out.
    """
    a, b = links.columns
    edges = keep(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "component-edges",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = keep(stars(stars(edges, large=True), large=False), "component-edges")
