"""64-bit hashes of words and of word or byte windows, computed in numpy inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the input reaches every bit of the output."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_HASHES = mixed(np.arange(1, 257, dtype=U64))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=4)
def power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, U64)
    table[0] = 1
    return np.multiply.accumulate(table)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the power 0 to n - 1, modulo 2 ** 64."""
    return power_table(base, 1 << max(12, n.bit_length()))[:n]


def sums(units: np.ndarray) -> np.ndarray:
    """Weighted prefix sums, from which ``part`` takes the hash of any part."""
    return np.concatenate([np.zeros(1, U64), np.cumsum(units * powers(BASE, len(units)))])


def part(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``start`` to ``end``, end exclusive; equal parts have equal hashes anywhere."""
    shifted = (prefix[end] - prefix[start]) * powers(INVERSE, len(prefix))[start]
    return mixed(shifted + (end - start).astype(U64))


def windows(units: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` units."""
    start = np.arange(max(0, len(units) - size + 1))
    return part(sums(units), start, start + size)


def word_bounds(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space."""
    spaced = np.concatenate([[True], IS_SPACE[np.frombuffer(raw, np.uint8)], [True]])
    turns = np.flatnonzero(spaced[1:] != spaced[:-1])
    return turns[::2], turns[1::2]


def byte_units(raw: bytes) -> np.ndarray:
    return BYTE_HASHES[np.frombuffer(raw, np.uint8)]


def word_units(raw: bytes) -> np.ndarray:
    """One hash for each word."""
    return part(sums(byte_units(raw)), *word_bounds(raw))


def shingle_set(raw: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all windows of ``size`` words; fewer words count as one shingle."""
    units = word_units(raw)
    if not len(units):
        return units
    return np.unique(windows(units, min(size, len(units))))
