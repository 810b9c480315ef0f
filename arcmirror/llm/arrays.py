"""Text columns as flat NumPy arrays.

Inside a task, the texts of an Arrow batch lie in one byte buffer.  The
functions here find words and hash them for a whole slice of that buffer at
once, so no Python loop runs over words.  A word is a run of bytes other than
space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE_INT = 0x9E3779B97F4A7C15
_INVERSE_INT = pow(_BASE_INT, -1, 2**64)
#: Powers of the base are kept for so many positions; those of whole blocks follow from them.
_BLOCK = 4096
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _block_powers(base: int, count: int) -> np.ndarray:
    return _powers(pow(base, _BLOCK, 2**64), count)


_POWERS, _INVERSES = _powers(_BASE_INT, _BLOCK), _powers(_INVERSE_INT, _BLOCK)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective 64-bit scramble (the finalizer of splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets at which each begins (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches, column: str = "text", max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batches again in slices whose texts hold about ``max_bytes`` (one
    longer text makes a slice of its own), which bounds a task's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
        start = 0
        while start < batch.num_rows:
            end = max(int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1, start + 1)
            yield batch.slice(start, end - start)
            start = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each of the ascending spans.

    A hash is a polynomial of the span's bytes.  It is the difference of two running
    sums over the data, shifted to the start by the inverse power of the base."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    low, high = int(starts[0]), int(ends.max())
    sums = np.zeros(((high - low) // _BLOCK + 1, _BLOCK), np.uint64)
    flat = sums.reshape(-1)
    np.take(_BYTE, data[low:high], out=flat[1:high - low + 1], mode="clip")
    sums *= _POWERS
    sums *= _block_powers(_BASE_INT, len(sums))[:, None]
    np.cumsum(flat, out=flat)
    at = starts - low
    back = _INVERSES[at % _BLOCK] * _block_powers(_INVERSE_INT, len(sums))[at // _BLOCK]
    return mix((flat[ends - low] - flat[at]) * back + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a slice: byte spans, hashes, and each document's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, length: int) -> np.ndarray:
        """Starts of all windows of ``length`` words that lie in one document."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        return np.flatnonzero(room >= length)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of ``texts``; ``lower`` folds A-Z first."""
    data, offsets = text_buffer(texts)
    if lower:
        data = LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = ~SPACE[data]
    before, after = np.roll(word, 1), np.roll(word, -1)
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), span_hashes(data, starts, ends))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` values from each position on, by doubling;
    the last ``length - 1`` positions have none."""
    size, out = 1, hashes
    while size < length:
        step = min(size, length - size)
        out = mix(out[:len(out) - step] * np.uint64(3) + mix(out[step:], size)) if len(out) > step else out[:0]
        size += step
    return out


def sliding(reduce, values: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` (np.minimum or np.maximum) over each ``width`` values in a row."""
    size, out = 1, values
    while size < width:
        step = min(size, width - size)
        out = reduce(out[:-step], out[step:]) if len(out) > step else out[:0]
        size += step
    return out


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space."""
    chosen = np.flatnonzero(keep)
    rows = words.rows[chosen]
    gap = np.zeros(len(chosen), np.int64)
    gap[1:] = rows[1:] == rows[:-1]
    lengths = words.ends[chosen] - words.starts[chosen]
    ends = np.cumsum(lengths + gap)
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    inner = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[inner + np.repeat(ends - lengths, lengths)] = words.data[inner + np.repeat(words.starts[chosen], lengths)]
    bounds = np.concatenate([[0], ends])[np.searchsorted(rows, np.arange(len(words.first)))].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(out)]).cast(pa.string())
