"""Shards of nearly equal size from groups that must stay whole.

Best fit decreasing: groups enter by falling size, each into the open shard with
the least room that still takes it, found in a balanced tree of remaining rooms.
Groups of one size are interchangeable, so sizes are packed with their counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelens.llm.tables import keep
from pricelens.llm.text import whole


@dataclass
class Node:
    """A node of an AVL tree over (room, shard)."""

    key: tuple[int, int]
    left: Node | None = None
    right: Node | None = None
    height: int = 1


def height(node: Node | None) -> int:
    return node.height if node else 0


def rotated(node: Node, side: str) -> Node:
    """The child on the other side becomes the root; the node goes down to ``side``."""
    other = "right" if side == "left" else "left"
    top = getattr(node, other)
    setattr(node, other, getattr(top, side))
    node.height = 1 + max(height(node.left), height(node.right))
    setattr(top, side, node)
    top.height = 1 + max(height(top.left), height(top.right))
    return top


def balanced(node: Node) -> Node:
    node.height = 1 + max(height(node.left), height(node.right))
    for side, other in (("left", "right"), ("right", "left")):
        child = getattr(node, other)
        if height(child) > height(getattr(node, side)) + 1:
            if height(getattr(child, side)) > height(getattr(child, other)):
                setattr(node, other, rotated(child, other))
            return rotated(node, side)
    return node


def inserted(node: Node | None, key: tuple[int, int]) -> Node:
    if node is None:
        return Node(key)
    if key < node.key:
        node.left = inserted(node.left, key)
    else:
        node.right = inserted(node.right, key)
    return balanced(node)


def removed(node: Node | None, key: tuple[int, int]) -> Node | None:
    if node is None:
        return None
    if key < node.key:
        node.left = removed(node.left, key)
    elif key > node.key:
        node.right = removed(node.right, key)
    elif node.left is None or node.right is None:
        return node.left or node.right
    else:
        least = node.right
        while least.left:
            least = least.left
        node.key = least.key
        node.right = removed(node.right, least.key)
    return balanced(node)


def tightest(node: Node | None, size: int) -> tuple[int, int] | None:
    """The least (room, shard) with room for ``size``."""
    best = None
    while node:
        if node.key[0] >= size:
            best, node = node.key, node.left
        else:
            node = node.right
    return best


def best_fit(sizes: Sequence[tuple[int, int]], capacity: int) -> list[list[tuple[int, int]]]:
    """For every (size, count), in falling order of size: how many go to which shard, as (shard, count).

    A new shard opens only where none has room.  The tightest shard stays the tightest
    when it takes an item, so it takes as many of one size as it can at once.
    """
    rooms, placed, opened = None, [], 0
    for size, count in sizes:
        own = []
        while count:
            key = tightest(rooms, size)
            if key is None:
                key, opened = (max(capacity, size), opened), opened + 1
            else:
                rooms = removed(rooms, key)
            n = min(count, key[0] // size)
            rooms = inserted(rooms, (key[0] - n * size, key[1]))
            own.append((key[1], n))
            count -= n
        placed.append(own)
    return placed


def pack_evenly(sizes: Sequence[tuple[int, int]], n_shards: int) -> list[list[tuple[int, int]]]:
    """Shards 0 to n_shards - 1 for (size, count) in falling order of size, at the least capacity found to fit.

    A size above the fair share of what is left gets a shard of its own, so that it
    doesn't widen the others.
    """
    alone, rest, left = [], sum(size * count for size, count in sizes), list(sizes)
    while left and len(alone) < n_shards - 1 and left[0][0] * (n_shards - len(alone)) > rest:
        size, count = left[0]
        alone.append(size)
        rest -= size
        left[:1] = [(size, count - 1)] if count > 1 else []
    n = n_shards - len(alone)

    def packed(capacity: int) -> list[list[tuple[int, int]]] | None:
        placed = best_fit(left, capacity)
        return placed if max((shard for own in placed for shard, _ in own), default=0) < n else None

    # Small groups fill nearly all gaps, so the answer is mostly near the fair share.
    low, step = -(-rest // n), 1
    high = low
    while (best := packed(high)) is None:
        low, high, step = high + 1, high + step, 2 * step
    while low < high:
        middle = (low + high) // 2
        if found := packed(middle):
            best, high = found, middle
        else:
            low = middle + 1
    moved = [[(len(alone) + shard, count) for shard, count in own] for own in best]
    whole_sizes = [[] for _ in sizes]
    for shard, size in enumerate(alone):
        whole_sizes[next(i for i, (s, _) in enumerate(sizes) if s == size)].append((shard, 1))
    for own, into in zip(reversed(moved), reversed(whole_sizes)):
        into.extend(own)
    return whole_sizes


def shard_groups(rows: DataFrame, n_shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot`` to rows ``doc_id, size, group``; a group (a long) shares a shard.

    Slots count the rows of a shard from 0 without gaps, in order of ``doc_id``.  ``rows``
    is read more than once, so it should be a written table.  Sizes are at least 1.
    """
    groups = keep(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "document-groups")
    # Different sizes add up to the total at most, so there are fewer than the root of twice the total.
    sizes = [tuple(r) for r in groups.groupBy("bytes").count().orderBy(F.desc("bytes")).collect()]
    placed = []
    for (size, _), own in zip(sizes, pack_evenly(sizes, n_shards), strict=True):
        first = 0
        for shard, count in own:
            placed.append((size, first, first + count, shard))
            first += count
    # One row for each size, and one more for each time that a shard is full.
    places = rows.sparkSession.createDataFrame(placed, "bytes long, first long, end long, shard int")
    ranked = numbered(groups, "bytes", "group", "rank")
    chosen = ranked.join(F.broadcast(places), "bytes").where("rank >= first and rank < end").select("group", "shard")
    return numbered(rows.join(chosen, "group").drop("group"), "shard", "doc_id", "slot")


def numbered(rows: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Numbers the rows of each ``key`` from 0 by ``order``, however many tasks share them.

    The rows are dealt by range and written, so each part starts where the one before ends.
    """
    ranges = keep(rows.repartitionByRange(key, order).withColumn("_part", F.spark_partition_id()), f"{name}-ranges")
    before = W.partitionBy(key).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = (
        ranges.groupBy(key, "_part")
        .agg(F.count("*").alias("n"))
        .select(key, "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(W.partitionBy(key, "_part").orderBy(order))
    return (
        ranges.withColumn("_n", within)
        .join(starts, [key, "_part"])
        .withColumn(name, (F.col("_start") + F.col("_n") - 1).cast("long"))
        .drop("_part", "_n", "_start")
    )


def shard_documents(docs: DataFrame, n_shards: int = 8, text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: shards of nearly equal bytes; equal texts stay together.

    A document's size is the UTF-8 length of its text plus 1.  A missing text counts
    as an empty one.  Repeated rows are separate rows of one group.
    """
    raw = whole(text).cast("binary")
    sizes = docs.select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.xxhash64(raw).alias("group"),
    )
    return shard_groups(keep(sizes, "document-sizes"), n_shards)
