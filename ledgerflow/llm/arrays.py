"""Texts as flat numpy arrays: the shared groundwork of the Arrow-batched operators.

A word is a run of ASCII letters, digits or any non-ASCII characters, compared without
regard to case. Every function takes whole texts; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task. One longer text still forms a slice of its own.
SLICE_BYTES = 2 << 20

#: An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every input bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = {}


def power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64; kept for the next slice unless very large."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(size, base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if size <= 2 * SLICE_BYTES:
            _powers[base] = table
    return table[:size]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each begins (and the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """The words of several texts. Text i has the words first[i] to first[i + 1] - 1."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """Find and hash all words; ``starts`` and ``ends`` are byte positions in the lower-cased texts."""
    data, bounds = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64))
    inside = _WORD_BYTE[data]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[inner] = inside[inner]
    closes[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power_table(BASE, len(data)), out=sums[1:])
    inverse = power_table(INVERSE, len(data))
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first run of each text (and the end).

    A text of fewer words, but at least one, has a single run of all its words.
    """
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    stop = np.repeat(words.first[1:], runs)
    out = np.zeros(first[-1], np.uint64)
    for k in range(size):
        here = at + k
        word = words.hashes[np.minimum(here, max(len(words.hashes) - 1, 0))] if len(words.hashes) else out
        out = out * np.uint64(BASE) + np.where(here < stop, word, np.uint64(0))
    return mix(out), first
