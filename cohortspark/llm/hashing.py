"""Vectorised 64-bit hashes of the words and word shingles of an Arrow string column.

Words are maximal runs of bytes other than space and 0x09-0x0D, with A-Z folded to a-z.
All work is done on the column's UTF-8 buffer in pieces of about ``PIECE`` bytes that end
at white space, so that one very long text needs no more memory than many short ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, and 5 modulo 8: long period modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its rows; null rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each row."""
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    row_starts = np.unique(bounds[:-1][bounds[:-1] < len(data)])
    at = 0
    while at < len(data):
        end = min(len(data), at + PIECE)
        while end < len(data):  # go on to a white space or the start of a row
            spaces = np.flatnonzero(_SPACE[data[end : end + PIECE]])
            stop = end + int(spaces[0]) if len(spaces) else min(len(data), end + PIECE)
            k = int(np.searchsorted(row_starts, end))
            if k < len(row_starts) and row_starts[k] <= stop:
                end = int(row_starts[k])
                break
            end = stop
            if len(spaces):
                break
        piece = data[at:end]
        inside = ~_SPACE[piece]
        before = np.concatenate(([False], inside[:-1]))
        cuts = row_starts[np.searchsorted(row_starts, at) : np.searchsorted(row_starts, end)] - at
        before[cuts] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:], [False]))
        after[cuts[cuts > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        up, down = _powers(1 << max(20, (len(piece)).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * up[: len(piece)], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        firsts.append(starts + at)
        at = end
    first = np.concatenate(firsts)
    return np.concatenate(hashes), np.diff(np.searchsorted(first, bounds))


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """For each row the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle; a text without
    words, or a null, has none.
    """
    data, bounds = string_buffers(column)
    words, counts = word_hashes(data, bounds)
    factors = mix(np.arange(11, 11 + size, dtype=np.uint64))  | np.uint64(1)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        rolled += words[j : j + len(rolled)] * factors[j]
    rolled = mix(rolled)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(rolled[at : at + n - size + 1]))
        elif n:
            out.append(mix((words[at : at + n] * factors[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n)))
        else:
            out.append(np.zeros(0, np.uint64))
        at += n
    return out


def set_key(members: np.ndarray) -> int:
    """A signed 64-bit identity of a set of hashes; 0 for the empty set."""
    return int(mix(members + np.uint64(0x51ED2701)).sum(dtype=np.uint64).astype(np.int64)) if len(members) else 0
