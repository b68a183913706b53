"""Benchmark items that leaked into documents, found despite small edits.

An item with an error budget of k edits is cut into k + 1 pieces.  Any passage
within k edits of the item holds one piece unchanged, so exact piece hits lead to
every such passage; bit-parallel edit distance then confirms or rejects each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import keep

#: Edits allowed for each 100 characters of an item.
EDIT_PERCENT = 5
#: Items are searched in blocks of about this much text, and in one pass over the documents for
#: so many blocks.  This bounds the automata that a worker holds, and each is built once there.
BLOCK_CHARS = 4_000_000
BLOCKS_PER_PASS = 2

LEAKS = "array<struct<item_id:bigint, distance:int, end:int>>"
LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("end", pa.int32())]))


class Item(NamedTuple):
    item_id: int | None
    text: str
    budget: int


def normalized(text: str) -> str:
    """Lower case, white space runs as single spaces."""
    return " ".join(text.lower().split())


def pieces(text: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` nearly equal pieces with their offsets."""
    cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of the pattern to any part of the text, and where that part ends.

    Myers' algorithm: a column of the distance table is kept as two bit vectors, of
    rises and of falls, so that one text character costs a few integer operations.
    """
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        where[char] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    rises, falls, distance = full, 0, len(pattern)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = where.get(char, 0)
        vertical = equal | falls
        horizontal = (((equal & rises) + rises) ^ rises) | equal
        up = falls | (~(horizontal | rises) & full)
        down = rises & horizontal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = down | (~(vertical | up) & full), up & vertical
        best = min(best, (distance, end))
    return best


@lru_cache(maxsize=BLOCKS_PER_PASS)
def piece_automaton(items: tuple[Item, ...]) -> ahocorasick.Automaton:
    places = defaultdict(list)
    for n, item in enumerate(items):
        for offset, piece in pieces(item.text, item.budget):
            places[piece].append((n, offset))
    automaton = ahocorasick.Automaton()
    for piece, found in places.items():
        automaton.add_word(piece, (len(piece), found))
    automaton.make_automaton()
    return automaton


def leaks_in(text: str, items: tuple[Item, ...]) -> list[tuple[int | None, int, int]]:
    """``(item_id, distance, end)`` of every item in the text; ends count normalised characters."""
    text = normalized(text)
    starts: dict[int, set[int]] = defaultdict(set)
    for last, (length, found) in piece_automaton(items).iter(text):
        for n, offset in found:
            starts[n].add(last + 1 - length - offset)
    leaks = []
    for n, own in starts.items():
        item = items[n]
        best, done = None, None
        for start in sorted(own):
            if done is not None and start <= done:
                continue  # the window before covers it
            low = max(0, start - item.budget)
            # Starts up to one budget on share the window.
            done = start + item.budget
            distance, end = best_match(item.text, text[low : done + len(item.text) + item.budget])
            if distance <= item.budget and (best is None or distance < best[0]):
                best = (distance, low + end)
            if best and not best[0]:
                break
        if best:
            leaks.append((item.item_id, *best))
    return sorted(leaks, key=lambda x: (x[0] is None, x))


def leak_finder(items: tuple[Item, ...]) -> Callable[[pa.Array], pa.Array]:
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found = leaks_in(text.as_py(), items) if text.is_valid else []
            rows.append([{"item_id": i, "distance": d, "end": e} for i, d, e in found])
        return pa.array(rows, LEAK_TYPE)

    return find


def item_blocks(items: DataFrame, edit_percent: int, block_chars: int) -> list[tuple[Item, ...]]:
    blocks: list[list[Item]] = []
    room = 0
    for row in items.select("item_id", "text").where("text is not null").toLocalIterator():
        text = normalized(row.text)
        if not text:
            continue
        if not blocks or len(text) > room:
            blocks.append([])
            room = block_chars
        blocks[-1].append(Item(row.item_id, text, len(text) * edit_percent // 100))
        room -= len(text)
    return [tuple(block) for block in blocks]


def find_leaks(
    docs: DataFrame, items: DataFrame, edit_percent: int = EDIT_PERCENT, text: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Adds ``leaks`` to every document: each leaked item once, with its best match.

    ``items`` (item_id, text) is the benchmark, a query set that is read block by
    block; documents are never shuffled.  Missing and empty texts of either table
    match nothing; repeated items are each reported.
    """
    blocks = item_blocks(items, edit_percent, block_chars)
    found: Column = F.array().cast(LEAKS)
    for n, block in enumerate(blocks):
        if n and n % BLOCKS_PER_PASS == 0:
            docs, found = keep(docs.withColumn("leaks", found), "searched-documents"), F.col("leaks")
        found = F.concat(found, F.arrow_udf(leak_finder(block), LEAKS)(F.col(text)))
    return docs.withColumn("leaks", found)
