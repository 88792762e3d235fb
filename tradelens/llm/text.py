"""Words, lines and their hashes for whole Arrow batches of texts.

The functions work on the UTF-8 bytes of many texts at once with numpy, so no
Python string is made per word. Words are runs of bytes other than space and
tab to carriage return. Blocks of half a megabyte bound the memory; a text is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# One random odd number for each byte value; every worker draws the same ones.
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


class Block(NamedTuple):
    first: int  # row of the batch that the block starts with
    data: np.ndarray  # bytes of its texts, one after another
    offsets: np.ndarray  # where each text starts, and the end of the last


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray  # text of the block that each word is in


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts (null: empty) in blocks of about ``most`` bytes, one text at least."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray = SOLID) -> Words:
    """Longest runs of the bytes that ``alphabet`` marks, within one text each."""
    solid = alphabet[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    full = np.flatnonzero(np.diff(offsets) > 0)
    begins[offsets[full]] = solid[offsets[full]]
    ends[offsets[full + 1] - 1] = solid[offsets[full + 1] - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1)


def lines(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The parts between line feeds that hold a word."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)],
                      offsets[np.searchsorted(offsets, starts, "right")])
    solid = np.concatenate([[0], np.cumsum(SOLID[data])])
    full = solid[ends] > solid[starts]
    starts, ends = starts[full], ends[full]
    return Words(starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finishing step of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from running sums of one polynomial."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data))[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts]
                 + (ends - starts).astype(np.uint64))


def window_hashes(word_hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and the index of each run's first word."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(row[:n] == row[size - 1:])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + word_hashes[at + k]
    return mixed(total), at


def repeats(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more in their text, and which follow an equal one there."""
    keys = mixed(hashes ^ (row.astype(np.uint64) * np.uint64(BASE)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    several = later.copy()
    several[order[:-1]] |= same
    return several, later


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Totals of per-byte values over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]
