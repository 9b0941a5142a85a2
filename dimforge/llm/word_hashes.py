"""Hashes of words and of runs of consecutive words, for whole Arrow columns of texts.

A word is a longest run of UTF-8 bytes other than the ASCII white space
0x20 and 0x09-0x0D. Both levels are polynomial (Rabin-Karp) hashes modulo
2**64: bytes are first replaced by random odd numbers, and every sum passes
through a bit mixer, so that structured words do not cancel out. Equal runs
have equal hashes on every machine. Two given different runs share a hash with
a probability of about 2**-64.

Numpy works on the column's own buffers, in slices of about a megabyte, so that
memory does not depend on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
EMPTY = np.zeros(0, np.uint64)


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random odd number for each byte, 0 for white space; A-Z as a-z if case is folded."""
    codes = np.random.Generator(np.random.PCG64(20240501)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    codes[list(WHITE_SPACE)] = 0
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept for the next slice unless there are very many."""
    if len(_powers.get(base, EMPTY)) < count:
        factors = np.full(max(count, 1 << 16), base, np.uint64)
        factors[0] = 1
        factors = np.multiply.accumulate(factors)
        if count > 2 * SLICE_BYTES:
            return factors[:count]
        _powers[base] = factors
    return _powers[base][:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets into the bytes), a few megabytes or one row at a time."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words in each row."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    inside = np.ones(256, bool)
    inside[list(WHITE_SPACE)] = False
    inside = inside[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]  # a word ends with its row
    opens[offsets[:-1][full]] = inside[offsets[:-1][full]]
    closes[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.diff(np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hash of every word, given where words start."""
    if not len(starts):
        return EMPTY
    up = powers(BYTE_BASE, len(data))
    sums = np.add.reduceat(codes[data] * up, starts)
    return mixed(sums * powers(pow(BYTE_BASE, -1, 1 << 64), len(data))[starts])


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of `width` words within a row, in order, and the position of its first word."""
    last = len(words) - width + 1
    if last <= 0:
        return EMPTY, np.zeros(0, np.int64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(WORD_BASE, len(words)), out=sums[1:])
    hashes = (sums[width:] - sums[:last]) * powers(pow(WORD_BASE, -1, 1 << 64), last)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.flatnonzero(row[:last] == row[width - 1 :])
    return mixed(hashes[at]), at
