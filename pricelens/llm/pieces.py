"""Encoding and decoding text with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a text once.  At each position its
output links give every piece that ends there, and the best score up to that
position is relaxed over them.  A merge (BPE) model has no sum of scores to
maximise: there a piece may only follow another if merging the two together leaves
them as they are, which one piece at most satisfies at each position.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Encoded words and chunks that a worker remembers; it forgets them all when there are more.
REMEMBERED = 700_000
#: Score of a character that no piece covers; far below any path through pieces.
UNKNOWN_SCORE = -1e6
#: Matches whole texts.
WHOLE = ".+"
MODEL_FILE = "piece_bpe_32k.model"


class Model(NamedTuple):
    """A model's vocabulary as plain values, to send to the workers."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    unknown: int
    merges: bool


def load_model(path: str | None = None) -> Model:
    """Reads a model file; by default the one in the folder that TOKENIZER_DIR names.

    Merge models number their scores 0, -1, -2 and so on; others have log-probabilities.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = range(sp.get_piece_size())
    plain = [not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)) for i in ids]
    scores = [sp.get_score(i) for i in ids]
    return Model(
        tuple(sp.id_to_piece(i) if plain[i] else "" for i in ids),
        tuple(scores),
        tuple(i for i in ids if sp.is_byte(i)),
        sp.unk_id(),
        all(float(s).is_integer() for s, p in zip(scores, plain, strict=True) if p),
    )


class Encoder:
    """Encodes text with one model.  ``encode`` gives piece ids as little-endian int32 bytes."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.ids = {piece: i for i, piece in enumerate(model.pieces) if piece}
        self.sizes = [len(piece) for piece in model.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.grown = lru_cache(maxsize=None)(self.edges)  # one entry for each piece at most
        self.follows = lru_cache(maxsize=500_000)(self.stable)
        pattern = self.chunk_pattern()
        self.chunks = re.compile(pattern, re.DOTALL)
        #: No piece goes on over a single space, so words are encoded apart, too.
        self.by_word = pattern != WHOLE

    def chunk_pattern(self) -> str:
        """Chunks that no piece crosses, so that each is encoded on its own and remembered.

        Pieces don't go on after a letter with another sign, after a sign with a space,
        or over a line end.  Where a vocabulary has such pieces, texts stay whole.
        """
        letter, other = r"[^\W\d_²³¹]", rf"(?:(?![{SPACE}\n])[\W\d_²³¹])"
        crossing = re.compile(rf"\n.|.\n|[^{SPACE}]{SPACE}|{letter}{other}", re.DOTALL)
        if any(crossing.search(piece) for piece in self.ids):
            return WHOLE
        return rf"{SPACE}*{other}*{letter}+|{SPACE}*{other}+|{SPACE}+|\n+"

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """How the first and the last symbol of a piece grow while its characters merge.

        Each symbol comes with the score of the merge that takes it up; the whole piece
        has minus infinity.  Merging takes the best score first, then the leftmost.
        """
        parts, scores, ids = list(piece), self.model.scores, self.ids
        first, last = [], []
        while len(parts) > 1:
            joined = [(-scores[ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ids]
            if not joined:
                break
            cost, i = min(joined)
            if i == 0:
                first.append((parts[0], -cost))
            if i == len(parts) - 2:
                last.append((parts[-1], -cost))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (parts[0], -math.inf)], [*last, (parts[-1], -math.inf)]

    def stable(self, left: int, right: int) -> bool:
        """Whether merging keeps the border between two pieces; left is -1 at the start.

        At any time one symbol touches the border on either side.  They merge if
        that has a better score than the next merge of either with its own side.
        """
        head, _ = self.grown(self.model.pieces[right])
        if head[-1][0] != self.model.pieces[right]:
            return False
        if left < 0:
            return True
        _, tail = self.grown(self.model.pieces[left])
        i = j = 0
        while True:
            (a, next_left), (b, next_right) = tail[i], head[j]
            across = self.ids.get(a + b)
            if across is not None and self.model.scores[across] > next_left and self.model.scores[across] >= next_right:
                return False
            if next_left == next_right == -math.inf:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def last_merged(self, chunk: str) -> list[int]:
        """The last piece of every prefix of the chunk, by a merge model; -1 where no piece ends."""
        last, sizes, follows, done = [-1] * (len(chunk) + 1), self.sizes, self.follows, -1
        for at, i in self.automaton.iter(chunk):
            if at != done and follows(last[at + 1 - sizes[i]], i):
                last[at + 1], done = i, at
        return last

    def last_scored(self, chunk: str) -> list[int]:
        """The last piece on the best path to every position; -1 where only an unknown character leads."""
        n, sizes, scores = len(chunk), self.sizes, self.model.scores
        best, last, done = [0.0] + [-math.inf] * n, [-1] * (n + 1), 0
        for at, i in [*self.automaton.iter(chunk), (n, None)]:
            while done < at:  # no more pieces end here
                done += 1
                if best[done - 1] + UNKNOWN_SCORE > best[done]:
                    best[done], last[done] = best[done - 1] + UNKNOWN_SCORE, -1
            if i is not None and best[at + 1 - sizes[i]] + scores[i] > best[at + 1]:
                best[at + 1], last[at + 1] = best[at + 1 - sizes[i]] + scores[i], i
        return last

    def best_path(self, chunk: str) -> list[int]:
        """Piece ids of a chunk; characters that no piece covers give bytes, or the unknown piece."""
        last = self.last_merged(chunk) if self.model.merges else self.last_scored(chunk)
        n, path = len(chunk), []
        while n:
            if last[n] < 0:
                path += reversed(self.spelled(chunk[n - 1]))
                n -= 1
            else:
                path.append(last[n])
                n -= self.sizes[last[n]]
        return path[::-1]

    def spelled(self, char: str) -> list[int]:
        return [self.model.byte_ids[b] for b in char.encode()] if self.model.byte_ids else [self.model.unknown]

    def encode(self, text: str) -> bytes:
        """Literal space marks are spelled out, so that decoding doesn't take them for spaces."""
        if not text:
            return b""
        words = text.split(" ")
        if self.by_word and SPACE not in text and "" not in words:
            coded = list(map(self.words.get, words))
            if None in coded:
                coded = [self.learned_word(word) if ids is None else ids for word, ids in zip(words, coded, strict=True)]
            return b"".join(coded)
        first, *rest = text.split(SPACE)
        mark = np.array(self.spelled(SPACE), "<i4").tobytes()
        return mark.join([self.encode_spaced(SPACE + first), *map(self.encode_spaced, rest)])

    def encode_spaced(self, text: str) -> bytes:
        return b"".join(map(self.learned, self.chunks.findall(text.replace(" ", SPACE))))

    def learned_word(self, word: str) -> bytes:
        """The ids of a word and the space before it, remembered if it is short."""
        ids = self.words.get(word)
        if ids is None:
            first, *rest = self.chunks.findall(SPACE + word)
            if rest:
                ids = self.learned_word(first[1:]) + b"".join(map(self.learned, rest))
            else:
                ids = np.array(self.best_path(first), "<i4").tobytes()
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            if len(word) < 64:
                self.words[word] = ids
        return ids

    def learned(self, chunk: str) -> bytes:
        """The chunk's ids, remembered if it is short."""
        ids = self.known.get(chunk)
        if ids is None:
            ids = np.array(self.best_path(chunk), "<i4").tobytes()
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(chunk) < 64:
                self.known[chunk] = ids
        return ids


@lru_cache(maxsize=1)
def encoder(model: Model) -> Encoder:
    return Encoder(model)


@lru_cache(maxsize=1)
def spellings(model: Model) -> pa.Array:
    table = [piece.replace(SPACE, " ").encode() for piece in model.pieces]
    for byte, i in enumerate(model.byte_ids):
        table[i] = bytes([byte])
    return pa.array(table, pa.large_binary())


def encode_batch(model: Model) -> Callable[[pa.Array], pa.Array]:
    def encode(texts: pa.Array) -> pa.Array:
        one = encoder(model).encode
        coded = [None if t is None else one(t) for t in (x.as_py() for x in texts)]
        ends = np.cumsum([0, *(len(c or b"") // 4 for c in coded)])
        offsets = pa.array(ends.astype("i4"), mask=np.array([*(c is None for c in coded), False]))
        return pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(c or b"" for c in coded), "<i4")))

    return encode


def decode_batch(model: Model) -> Callable[[pa.Array], pa.Array]:
    def decode(ids: pa.Array) -> pa.Array:
        """All rows at once: the spelling of every piece, joined by row, without the space that encoding puts first."""
        offsets = pa.array(ids.offsets.to_numpy(), mask=np.append(~np.asarray(ids.is_valid()), False))
        rows = pa.ListArray.from_arrays(offsets, spellings(model).take(ids.values))
        joined = pc.binary_join(rows, pa.scalar(b"", pa.large_binary()))
        spaced = pc.starts_with(joined, b" ")
        joined = pc.if_else(spaced, pc.binary_replace_slice(joined, 0, 1, b""), joined)
        try:
            return joined.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # byte pieces that make no characters
            return pa.array([x if x is None else x.decode(errors="replace") for x in joined.to_pylist()], pa.string())

    return decode


def encode_pieces(docs: DataFrame, model: Model, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Adds the piece ids of every whole text.

    An empty text has no pieces; a missing text has null.  Rows are encoded each on
    its own, in Arrow batches, so repeated rows and skew change nothing.
    """
    return docs.withColumn(ids, F.arrow_udf(encode_batch(model), "array<int>")(F.col(text)))


def decode_pieces(docs: DataFrame, model: Model, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """Sets the text that every row's piece ids spell; exact for models with byte pieces."""
    return docs.withColumn(text, F.arrow_udf(decode_batch(model), "string")(F.col(ids)))
