"""Near-duplicate groups: a Jaccard join in the metric space of word shingle sets.

The join first files documents under the rarest shingles that they share with others;
documents with too few shared shingles have no neighbour and leave at once.  Small
sketches of the sets settle that for most documents, whole sets for the rest.  What
remains falls into neighbourhoods that no link leaves, and each is joined by pivots.

Jaccard distance is a metric, so a pivot tells much about what lies near it.  Every
document belongs to the Voronoi region of its nearest pivot; the triangle inequality
bounds how far outside a region its links reach, and documents in that window are
replicated into it.  Regions are joined the same way until pivots part them no further.
A neighbourhood too large for one task is dealt over several, and then only documents
outside a region's largest component still have to meet the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import components
from pricelens.llm.hashing import U64, mixed, shingle_set
from pricelens.llm.tables import keep
from pricelens.llm.text import whole

SHINGLE_WORDS = 5
#: Least similarity of two linked documents, as a fraction.
SIMILAR = (3, 4)
#: Sets of 2 * SKETCH shingles or more are filed by a sketch: those of their shingles
#: whose hash lies below a bound that halves as sets double.
SKETCH = 64
#: How far chance can take a sketch from its set: 6 standard deviations, about 1 in 10 ** 9.
DEVIATIONS = 6.0
#: Shingles that one task joins at a time, about 8 MB; larger groups are dealt over several tasks.
BLOCK_SHINGLES = 1 << 20
#: Pivots of a region, and the least number of documents worth parting.
PIVOTS = 8
LEAST_REGION = 64

SET_COLUMNS = "doc_id long, set_key long, n long, level int, tokens array<long>"


def levels(n: int) -> list[int]:
    """Sketch levels of a set; two sets that can be similar have one in common."""
    level = max(0, int(math.log2(max(n, 1) / SKETCH)))
    largest = n * SIMILAR[1] // SIMILAR[0]
    return [level] + [level + 1] * (largest >= SKETCH << (level + 1))


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, sizes, at, tokens = [], [], [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            shingles = shingle_set((text.as_py() or "").encode().lower(), SHINGLE_WORDS)
            key = mixed(mixed(shingles + U64(7)).sum(keepdims=True) ^ shingles.sum(keepdims=True))
            for level in levels(len(shingles)):
                below = shingles[: np.searchsorted(shingles, U64((1 << 64) - 1 >> level), "right")]
                ids.append(doc_id)
                keys.append(int(key.view(np.int64)[0]))
                sizes.append(len(shingles))
                at.append(level)
                tokens.append(mixed(below + U64(level)).view(np.int64))
        ends = np.cumsum([0, *map(len, tokens)])
        joined = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
        yield pa.record_batch(
            [
                pa.array(ids, pa.int64()),
                pa.array(keys, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(at, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(joined)),
            ],
            names=["doc_id", "set_key", "n", "level", "tokens"],
        )


def may_differ(n: Column, level: Column) -> Column:
    """How many tokens of a set's sketch a similar set can lack."""
    most = F.floor(n * (SIMILAR[1] - SIMILAR[0]) / SIMILAR[1])
    share = F.pow(F.lit(0.5), level)
    expected = most * share
    return F.when(level == 0, most).otherwise(
        F.ceil(expected + DEVIATIONS * F.sqrt(expected * (1 - share)) + DEVIATIONS)
    )


def with_company(shapes: DataFrame, sketches: DataFrame) -> DataFrame:
    """``doc_id`` of documents that share enough of a sketch with others to have a neighbour.

    ``shapes`` has ``doc_id, set_key, level, n``, ``sketches`` the tokens too.  Equal sets are one document, the one with the least id.
    """
    one = ["set_key", "level"]
    tokens = sketches.groupBy(*one).agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens"))
    # A token that one document has alone names that document.
    alone = (
        tokens.select("doc_id", "level", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("df"), F.min("doc_id").alias("doc_id"), F.min("level").alias("level"))
        .where("df = 1")
        .groupBy("doc_id", "level")
        .agg(F.count("*").alias("alone"))
    )
    sets = shapes.groupBy(*one).agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    # An id with several texts stays in any case.
    docs = sets.groupBy("doc_id", "level").agg(F.max("n").alias("n"), F.count("*").alias("texts"))
    lacking = F.coalesce("alone", F.lit(0)) <= may_differ(F.col("n"), F.col("level"))
    return docs.join(alone, ["doc_id", "level"], "left").where(lacking | (F.col("texts") > 1)).select("doc_id").distinct()


def rare_regions(sets: DataFrame) -> DataFrame:
    """``token, doc_id, n``: every document under its rarest shared shingles, as many as a neighbour can't lack.

    Shingles that one document has alone come first and lead nowhere.
    """
    single = sets.select("doc_id", F.explode("shingles").alias("token"))
    shared = single.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ranked = (
        single.join(shared, "token")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("shared"))
        .join(sets.select("doc_id", F.size("shingles").cast("long").alias("n")), "doc_id")
    )
    alone = F.col("n") - F.size("shared")
    take = (may_differ(F.col("n"), F.lit(0)) + 1 - alone).cast("int")
    return (
        ranked.where(take > 0)
        .select("doc_id", "n", F.explode(F.slice("shared", 1, take)).alias("t"))
        .select("t.token", "doc_id", "n")
    )


def set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set((t.as_py() or "").encode().lower(), SHINGLE_WORDS).view(np.int64) for t in batch["text"]]
        yield pa.record_batch([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])


class Neighbourhood:
    """Shingle sets that one task joins, with the component of each as far as known."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, component: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        self.ends = np.concatenate([[0], np.cumsum(sizes)])
        self.tokens, self.sizes, self.component = tokens, sizes, component
        self.sorted = tokens[order]
        self.owners = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.measured = np.zeros(len(sizes), bool)

    def distances(self, pivot: int) -> np.ndarray:
        """Distance of every set from the pivot; joins the components that its links connect."""
        own = self.tokens[self.ends[pivot] : self.ends[pivot + 1]]
        first, last = np.searchsorted(self.sorted, own, "left"), np.searchsorted(self.sorted, own, "right")
        counts = last - first
        places = np.repeat(last - np.cumsum(counts), counts) + np.arange(counts.sum())
        shared = np.bincount(self.owners[places], minlength=len(self.sizes))
        union = self.sizes + self.sizes[pivot] - shared
        linked = np.unique(self.component[SIMILAR[1] * shared >= SIMILAR[0] * union])
        if len(linked) > 1:
            self.component[np.isin(self.component, linked)] = linked[0]
        self.measured[pivot] = True
        return 1 - shared / union

    def join(self, region: np.ndarray) -> None:
        """Connects all sets of the region that links within it connect."""
        cells = self.cells(region) if len(region) >= LEAST_REGION else [region]
        if sum(map(len, cells)) < 2 * len(region) and max(map(len, cells)) <= len(region) // 2:
            for cell in cells:
                self.join(cell)
            return
        # A link between two components has an end outside the largest one.
        while True:
            names, sizes = np.unique(self.component[region], return_counts=True)
            outside = region[(self.component[region] != names[sizes.argmax()]) & ~self.measured[region]]
            if not len(outside):
                return
            self.distances(outside[0])

    def cells(self, region: np.ndarray) -> list[np.ndarray]:
        """Voronoi regions of some pivots, each with the documents that its own may link to."""
        reach = 1 - SIMILAR[0] / SIMILAR[1] + 1e-9
        pivots = region[:: -(-len(region) // PIVOTS)]
        away = np.stack([self.distances(pivot)[region] for pivot in pivots])
        nearest, home = away.min(axis=0), away.argmin(axis=0)
        # What no pivot can link to makes up a region without a pivot.
        far = nearest > reach * 3
        cells = [region[nearest > reach * 2]] if far.any() else []
        for i, distance in enumerate(away):
            own = distance[(home == i) & ~far]
            if len(own):
                cells.append(region[(distance <= own.max() + reach) & (distance <= nearest + 2 * reach)])
        return cells


def join_block(block: pa.Table) -> pa.Table:
    shingles = block["shingles"].combine_chunks()
    sizes = np.diff(shingles.offsets.to_numpy())
    ids = block["doc_id"].to_numpy()
    near = Neighbourhood(shingles.flatten().to_numpy(), sizes, block["component"].to_numpy().copy())
    near.join(np.arange(len(ids)))
    return pa.table({"doc_id": ids, "component": near.component})


def blocks_joined(placed: DataFrame, sets: DataFrame, *block: str) -> DataFrame:
    """``doc_id, component`` after joining each block of ``placed``, which has the same columns."""
    filled = placed.join(sets, "doc_id").select(*block, "doc_id", "component", "shingles")
    return filled.groupBy(*block).applyInArrow(join_block, "doc_id long, component long")


def parts(shingles: Column, block_shingles: int) -> Column:
    return F.greatest(F.ceil(shingles / block_shingles), F.lit(1)).cast("int")


def part_of(doc_id: str, salt: int, count: str) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(salt)), F.col(count)).cast("int")


def with_components(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Adds the component that the links give each document; on its own it is its own component."""
    known = components(links).toDF("doc_id", "component")
    return docs.join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def open_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """``token, i, j, doc_id, component``: blocks in which all pairs meet that may still connect components.

    ``members`` has ``token, doc_id, n, component``.  In a region, the documents outside
    its largest component meet all others.  Regions with the same members count once.
    """
    size = members.groupBy("token", "component").agg(
        F.count("*").alias("docs"),
        F.sum("n").alias("n"),
        *(F.bit_xor(F.xxhash64("doc_id", F.lit(salt))).alias(f"mark{salt}") for salt in (1, 2)),
    )
    regions = (
        size.groupBy("token")
        .agg(
            F.count("*").alias("components"),
            F.max(F.struct("docs", "component", "n")).alias("largest"),
            F.sum("n").alias("n"),
            F.bit_xor("mark1").alias("mark1"),
            F.bit_xor("mark2").alias("mark2"),
        )
        .where("components > 1")
        .groupBy("mark1", "mark2")
        .agg(F.min(F.struct("token", "largest", "n")).alias("r"))
        .select(
            "r.token",
            F.col("r.largest.component").alias("largest"),
            parts(F.col("r.n") - F.col("r.largest.n"), block_shingles).alias("rows"),
            parts(F.col("r.n"), block_shingles).alias("columns"),
        )
    )
    met = members.join(regions, "token")
    every = met.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))).withColumn(
        "j", part_of("doc_id", 3, "columns")
    )
    outside = (
        met.where("component != largest")
        .withColumn("i", part_of("doc_id", 4, "rows"))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
    )
    columns = ["token", "i", "j", "doc_id", "component"]
    return every.select(*columns).unionAll(outside.select(*columns)).distinct()


def metric_links(regions: DataFrame, sets: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, component``: links that connect all documents that similarity connects.

    ``regions`` files every document under tokens (``token, doc_id, n``) such that
    similar documents have one in common.
    """
    regions = keep(regions, "regions")
    first = regions.groupBy("token").agg(F.min("doc_id").alias("first"))
    areas = components(regions.join(first, "token").select("doc_id", "first")).toDF("doc_id", "area")
    docs = areas.join(sets.select("doc_id", F.size("shingles").alias("n")), "doc_id")
    count = docs.groupBy("area").agg(parts(F.sum("n"), block_shingles).alias("parts"))
    docs = keep(docs.join(count, "area"), "areas")
    dealt = docs.select("area", part_of("doc_id", 0, "parts").alias("part"), "doc_id", F.col("doc_id").alias("component"))
    found = keep(blocks_joined(dealt, sets, "area", "part"), "links")
    split = docs.where("parts > 1")
    if split.isEmpty():
        return found
    # Dealt anew, the parts of one large component meet.
    again = with_components(split, found).withColumn("part", part_of("doc_id", 5, "parts"))
    found = found.unionAll(keep(blocks_joined(again, sets, "area", "part"), "links"))
    members = with_components(regions.join(split.select("doc_id"), "doc_id"), found)
    rest = open_blocks(keep(members, "region-members"), block_shingles)
    return found.unionAll(keep(blocks_joined(rest, sets, "token", "i", "j"), "links"))


def near_duplicates(docs: DataFrame, text: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when their sets of 5-word shingles, A-Z in lower case, have a
    Jaccard similarity of 0.75 or more.  ``component_id`` is the least doc_id that
    links reach.  A text with fewer words is one shingle; a missing text or one
    without words has none and links with nothing.  Equal sets count once, so copies
    are never compared.  A task joins about ``block_shingles`` shingles at a time, which
    does not change the result.  Repeated rows stay; documents without an id keep a null
    component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole(text).alias("text"))
    sketches = texts.mapInArrow(sketch_batches, SET_COLUMNS)
    # The sketches are computed twice, as writing them would take half as much room as the texts.
    shapes = keep(sketches.drop("tokens"), "shapes")
    members = shapes.groupBy("doc_id", "set_key").agg(F.max("n").alias("n"))
    real = "n > 0 and doc_id is not null"
    firsts = shapes.where(real).groupBy("set_key").agg(F.min("doc_id").alias("first"))
    # Written, the ids have a known size, by which Spark decides whether the texts must be shuffled.
    needed = keep(with_company(shapes.where(real), sketches.where(real)), "needed")
    sets = keep(
        texts.join(needed, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(set_batches, "doc_id long, shingles array<long>"),
        "shingle-sets",
    )
    regions = rare_regions(sets)
    groups = components(metric_links(regions, sets, block_shingles))
    first_component = firsts.join(groups, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component_id")
    )
    labelled = members.join(first_component, "set_key", "left").select(
        F.col("doc_id").alias("_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
    return labelled.withColumnRenamed("_id", "doc_id")
