"""Whole-batch word work on Arrow text columns.

Words are runs of bytes other than space and ``\\x09``-``\\x0D``.  All functions
work on a batch's UTF-8 buffer at once, so no Python loop runs per word.  Null
texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in blocks of about this many bytes, so a batch's temporary
# arrays stay small; one longer text makes a block of its own.
BLOCK_BYTES = 1 << 20

# Bytes that belong to words: all but white space, or only letters and digits (any
# byte of a character beyond ASCII counts as a letter).
WORD = np.ones(256, bool)
WORD[[0x20, *range(0x09, 0x0E)]] = False
LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and the offsets between which each text lies."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, bytes, offsets."""
    data, offsets = text_buffer(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def byte_values(data: np.ndarray) -> np.ndarray:
    """The value that stands for each byte in hashes."""
    return _BYTE_VALUES[data]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span of the values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][:-1], out=sums[1:])
    return sums


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gets the hash of any span of bytes."""
    return running_sums(byte_values(data))


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end): equal bytes give equal hashes anywhere."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def find_words(data: np.ndarray, offsets: np.ndarray, within: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the offsets between which each text's words lie."""
    inside = within[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = before[1:].copy()
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[:-1] = inside[1:]
    after[-1:] = False
    filled = offsets[1:][offsets[1:] > offsets[:-1]]
    after[filled - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hashed_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, within: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and each text's offsets; ``lower`` folds A-Z to a-z."""
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, at = find_words(data, offsets, within)
    return span_hash(running_hash(data), starts, ends), at


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive entries; empty when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    up = powers(n)[0]
    total = words[:count].copy()
    for j in range(1, n):
        total += words[j:j + count] * up[j]
    return mix(total)
