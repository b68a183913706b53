"""Long passages that an earlier document already has, removed by word or by byte.

A passage is a window of 50 units.  Comparing every window of every document would
move each unit fifty times, so windows are grouped by an anchor: a place inside the
window that depends on the window's own content alone.  Equal windows have equal
anchors, wherever they stand.

Words get their anchors by recompression: in a few rounds neighbouring symbols are
paired and named by the hash of the pair, so equal stretches have equal symbols except
near their ends.  Bytes get theirs by suffix order: the least suffix in the window.

Neighbouring windows with one anchor travel as one run.  The runs are by far the largest
intermediate table, so they are shuffled once and only those with an equal elsewhere are
written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pricelens.llm.hashing import U64, byte_units, mixed, part, sums, word_units
from pricelens.llm.tables import keep
from pricelens.llm.text import whole

WINDOW = 50
#: Rounds of pairing: a symbol then spans 8 words at most, and depends on no word
#: further than 7 away.
ROUNDS = 3
LAST = U64((1 << 64) - 1)


class Unit(NamedTuple):
    """How texts are cut, and where in a window its anchor may lie: ``width`` places from ``margin`` on.

    A run holds at most ``longest`` windows.  The shorter it is, the more text all its
    windows have in common, and the fewer runs meet others by chance.
    """

    hashes: Callable[[bytes], np.ndarray]
    order: Callable[[bytes, np.ndarray], np.ndarray]
    split: Callable[[bytes], Sequence[bytes]]
    glue: bytes
    margin: int
    width: int
    longest: int


def recompressed(raw: bytes, units: np.ndarray) -> np.ndarray:
    """Rank of the symbol that starts at each word; the last rank where none starts.

    In each round half of all symbols, chosen by hash, may only open a pair and the
    others only close one.  Equal neighbours never pair, so the unknown length of a
    run that goes on beyond the window can't matter.
    """
    names, at = units, np.arange(len(units))
    for level in range(ROUNDS):
        opens = mixed(names + U64(level)) >> U64(63) == 0
        first = np.flatnonzero(opens[:-1] & ~opens[1:])
        names = names.copy()
        names[first] = mixed(names[first] * U64(3) + mixed(names[first + 1]) + U64(level))
        stays = np.ones(len(names), bool)
        stays[first + 1] = False
        names, at = names[stays], at[stays]
    ranks = np.full(len(units), LAST)
    ranks[at] = np.minimum(mixed(names), LAST - U64(1))
    return ranks


def suffix_order(raw: bytes, units: np.ndarray) -> np.ndarray:
    """The first eight bytes of every suffix as one number, which sorts as the suffixes do."""
    value = np.frombuffer(raw, np.uint8).astype(U64)
    for size in (1, 2, 4):
        after = np.concatenate([value[size:], np.zeros(size, U64)])[: len(value)]
        value = (value << U64(8 * size)) | after
    return value


WORDS = Unit(word_units, recompressed, bytes.split, b" ", margin=8, width=27, longest=27)
BYTES = Unit(byte_units, suffix_order, lambda raw: memoryview(raw).cast("c"), b"", margin=0, width=43, longest=22)


def leftmost_least(order: np.ndarray, width: int) -> np.ndarray:
    """For every start, the place of the least value among ``width`` places from there."""
    place, value, size = np.arange(len(order)), order, 1
    while size < width:
        step = min(size, width - size)
        later = value[step:] < value[:-step]
        place = np.where(later, place[step:], place[:-step])
        value = np.where(later, value[step:], value[:-step])
        size += step
    return place


def window_groups(raw: bytes, unit: Unit) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first start, count, hash of what such windows share, hash of the run."""
    hashes = unit.hashes(raw)
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    anchor = leftmost_least(unit.order(raw, hashes), unit.width)[unit.margin : unit.margin + n] - unit.margin
    # The last start that a run may have, counted from the anchor: equal windows agree on it.
    last = anchor - (anchor - np.arange(n)) // unit.longest * unit.longest
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (last[1:] != last[:-1])]))
    count = np.diff(np.append(first, n))
    prefix, anchor, last = sums(hashes), anchor[first], last[first]
    near = mixed(part(prefix, last, last + WINDOW + 1 - unit.longest) + (anchor - last).astype(U64))
    run = mixed(part(prefix, first, first + count + WINDOW - 1) + (anchor - first).astype(U64))
    return first, count, near.view(np.int64), run.view(np.int64)


def group_batches(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                found = [window_groups((t.as_py() or "").encode(), unit) for t in rows["text"]]
                ids = np.repeat(rows["doc_id"].to_numpy(zero_copy_only=False), [len(f[0]) for f in found])
                first, count, near, run = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pa.record_batch(
                    [pa.array(near, pa.int64()), pa.array(run, pa.int64()), pa.array(first * WINDOW + count, pa.int64()),
                     pa.array(ids, pa.int64())],
                    names=["near", "run", "place", "doc_id"],
                )

    return find


def text_runs(batch: pa.RecordBatch) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Every text with the first starts and the counts of its runs."""
    runs = batch["runs"]
    places, ends = runs.values.to_numpy(), runs.offsets.to_numpy()
    for text, start, end in zip(batch["text"], ends[:-1], ends[1:], strict=True):
        yield (text.as_py() or "").encode(), places[start:end] // WINDOW, places[start:end] % WINDOW


def single_windows(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The hash of every window of the given runs."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, (raw, first, count) in zip(batch["doc_id"].to_pylist(), text_runs(batch), strict=True):
                prefix = sums(unit.hashes(raw))
                start = np.unique(np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()))
                start = start[start + WINDOW < len(prefix)]
                yield pa.record_batch(
                    [pa.array(part(prefix, start, start + WINDOW).view(np.int64)), pa.array(start * WINDOW + 1, pa.int64()),
                     pa.array(np.full(len(start), doc_id), pa.int64())],
                    names=["hash", "place", "doc_id"],
                )

    return find


def cut_batches(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw, first, count in text_runs(batch):
                parts = unit.split(raw)
                n = len(parts)
                edge = np.bincount(np.minimum(first, n), minlength=n + 1)
                edge -= np.bincount(np.minimum(first + count + WINDOW - 1, n), minlength=n + 1)
                gone = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(gone, prepend=True, append=True)).tolist()
                stays = [parts[start:end] for start, end in zip(turns[::2], turns[1::2], strict=True)]
                # Stretches of bytes are joined as they are, those of words word by word.
                kept = unit.glue.join(chain.from_iterable(stays) if unit.glue else stays)
                spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                rows.append((n, int(gone.sum()), spans, kept))
            total, removed, spans, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())],
                names=["doc_id", "n_units", "n_removed", "n_spans", "kept"],
            )

    return cut


def remove_repeats(docs: DataFrame, unit: Unit, text: str = "text") -> DataFrame:
    """``doc_id, n_units, n_removed, n_spans, kept``: every text without passages of earlier documents.

    A unit goes if it lies in a window of 50 units that also starts in a document with
    a smaller doc_id.  ``kept`` is binary, as bytes can be cut within a character.
    Shorter texts stay whole; missing texts count as empty.  Rows without an id are
    neither searched nor cut.  Rows that share an id count as one document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole(text).alias("text"))
    groups = texts.where("doc_id is not null").mapInArrow(
        group_batches(unit), "near long, run long, place long, doc_id long"
    )
    equal, alike = W.partitionBy("near", "run"), W.partitionBy("near")
    # One shuffle and one sort serve both: equal runs lie next to each other among those alike.
    met = (
        groups.repartition("near")
        .withColumn("copy", F.col("doc_id") > F.min("doc_id").over(equal))
        .withColumn("shared", F.min("doc_id").over(alike) < F.max("doc_id").over(alike))
        .withColumn("varied", F.min("run").over(alike) < F.max("run").over(alike))
    )
    known = keep(met.where("copy or (shared and varied)").select("doc_id", "place", "copy"), "shared-windows")
    # Runs that differ can still share windows; the first document of each run stands for its copies.
    unsure = known.where("not copy").groupBy("doc_id").agg(F.collect_list("place").alias("runs"))
    single = texts.join(unsure, "doc_id").mapInArrow(single_windows(unit), "hash long, place long, doc_id long")
    copy = F.col("doc_id") > F.min("doc_id").over(W.partitionBy("hash"))
    repeated = keep(single.withColumn("copy", copy).where("copy").select("doc_id", "place"), "repeated-windows")
    runs = known.where("copy").select("doc_id", "place").unionAll(repeated).groupBy("doc_id").agg(
        F.collect_list("place").alias("runs"))
    return texts.join(runs, "doc_id", "left").mapInArrow(
        cut_batches(unit), "doc_id long, n_units long, n_removed long, n_spans long, kept binary"
    )
