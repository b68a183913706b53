"""CRC-32 of every run of words, from one scan of the text.

The scan stores the running checksum after every byte.  A checksum is linear over
GF(2), so the one of any part follows from the two prefixes that end at its edges:
the earlier prefix, moved on by the length of the part, cancels what came before it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

U32 = np.uint32
POLYNOMIAL = 0xEDB88320
FULL = U32(0xFFFFFFFF)
#: Bytes scanned side by side, and the base in which lengths are written.
SPAN = 64


def byte_table() -> np.ndarray:
    """What one byte adds to the checksum."""
    table = np.arange(256, dtype=U32)
    for _ in range(8):
        table = np.where(table & U32(1), (table >> U32(1)) ^ U32(POLYNOMIAL), table >> U32(1))
    return table


BYTE = byte_table()


def lookup(tables: np.ndarray, digit: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
    """Each checksum moved on by what ``digit`` stands for in ``tables``."""
    row = np.asarray(digit, np.int64) * 256
    return (
        tables[0].take(row + (crc & U32(255)))
        ^ tables[1].take(row + (crc >> U32(8) & U32(255)))
        ^ tables[2].take(row + (crc >> U32(16) & U32(255)))
        ^ tables[3].take(row + (crc >> U32(24)))
    )


@lru_cache(maxsize=8)
def shift_tables(level: int) -> np.ndarray:
    """For each byte of a checksum: its value moved on by 0 to 63 times 64 ** level zero bytes."""
    table = np.empty((SPAN, 4, 256), U32)
    table[0] = np.arange(256, dtype=U32) << (U32(8) * np.arange(4, dtype=U32)[:, None])
    for d in range(1, SPAN):
        crc = table[d - 1]
        if level:
            below = shift_tables(level - 1)
            table[d] = lookup(below, 1, lookup(below, SPAN - 1, crc))
        else:
            table[d] = BYTE[crc & U32(255)] ^ (crc >> U32(8))
    return np.ascontiguousarray(table.transpose(1, 0, 2)).reshape(4, -1)


def shifted(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Each checksum after ``n`` more zero bytes."""
    crc, n, level = lookup(shift_tables(0), n % SPAN, crc), n // SPAN, 1
    while n.any():
        far = np.flatnonzero(n)
        crc[far] = lookup(shift_tables(level), n[far] % SPAN, crc[far])
        n, level = n // SPAN, level + 1
    return crc


class RunningCrc:
    """The running checksum of ``raw``, from which ``part`` takes the CRC-32 of any part."""

    def __init__(self, raw: bytes) -> None:
        blocks = len(raw) // SPAN + 1
        columns = np.frombuffer(raw.ljust(blocks * SPAN, b"\0"), np.uint8).reshape(blocks, SPAN).T.astype(U32, order="C")
        # inside[k]: checksum of the first k bytes of every block.
        self.inside = np.zeros((SPAN + 1, blocks), U32)
        for k in range(SPAN):
            crc = self.inside[k]
            self.inside[k + 1] = BYTE[(crc ^ columns[k]) & U32(255)] ^ (crc >> U32(8))
        upto, step = self.inside[SPAN].copy(), 1
        while step < blocks:
            upto[step:] ^= shifted(upto[:-step], np.full(blocks - step, step * SPAN))
            step *= 2
        self.before = np.concatenate([np.zeros(1, U32), upto[:-1]])

    def prefix(self, end: np.ndarray) -> np.ndarray:
        block, k = end // SPAN, end % SPAN
        return lookup(shift_tables(0), k, self.before[block]) ^ self.inside[k, block]



def part(before: np.ndarray, upto: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of parts, from the prefixes before them and up to their ends."""
    return upto ^ shifted(before ^ FULL, length) ^ FULL
