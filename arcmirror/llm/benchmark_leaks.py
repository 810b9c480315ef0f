"""Finding benchmark items in documents, small edits allowed.

A CGK walk reads a sequence of words and repeats each one a random number of
times, the same for the same word and step.  Two sequences at a small edit
distance soon walk in step again, so many positions of their outputs agree and
the edit distance has become a Hamming distance.  Samples of a few positions then
serve as hash keys.  Walks are short and begin at every word of a document and of
an item, so that edits spoil some of them only; an item gets as many samples as
its length needs to be found with the target recall.  Every hit is verified by
its exact edit distance to a window of the item's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.arrays import mix, slices, span_hashes, words_of
from arcmirror.llm.storage import stored
from arcmirror.sources.tables import read_table

#: Items with fewer words (or characters of a script without spaces) identify
#: nothing and are not searched.
LEAST_WORDS = 5
#: Positions of a sample, the steps among which each is drawn, and samples taken
#: from one walk.  A sample counts when its positions lie on different words.
POSITIONS, GAP, SAMPLES = 3, 3, 8
STEPS = POSITIONS * GAP
#: The share to be found of the items that keep a share ``INTACT`` of their words.
RECALL, INTACT = 0.98, 0.5
#: Samples that stay in step and share no word with another, of all (measured on
#: items with typos in half of their words).
SOUND = 1 / 8
#: Benchmark items handed to every task at a time.
BLOCK = 20_000


@dataclass
class Units:
    """Words and single characters of a slice: byte spans, hashes, and each
    text's first one."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def part(self, start: int, end: int) -> bytes:
        """The text from one unit to another, with single spaces."""
        return b" ".join(self.data[self.starts[start]:self.ends[end - 1]].tobytes().split()) if start < end else b""


def units_of(texts: pa.Array) -> Units:
    """The words of all texts.  Characters of scripts without spaces (from U+3000
    on, three or four bytes in UTF-8) are units of their own."""
    words = words_of(texts, lower=True)
    single = np.flatnonzero((words.data >= 0xE3) & (words.data != 0xEF))
    if not len(single):
        return Units(words.data, words.starts, words.ends, words.first, words.hashes)
    starts = np.union1d(words.starts, single)
    ends = np.minimum(np.append(starts[1:], len(words.data)), words.ends[np.searchsorted(words.starts, starts, "right") - 1])
    bounds = np.append(words.starts, len(words.data))[words.first]
    return Units(words.data, starts, ends, np.searchsorted(starts, bounds), span_hashes(words.data, starts, ends))


def samples_for(size: int) -> int:
    """Samples at which an item of so many words is found with the target
    recall."""
    miss = math.log1p(-(INTACT**POSITIONS)) * size * SOUND
    return math.ceil(math.log(1 - RECALL) / miss)


def walk_keys(hashes: np.ndarray, samples: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hash keys of the walks from every word, sample by sample, and the
    words that have one."""
    padded = np.concatenate([hashes, np.zeros(STEPS + 1, np.uint64)])
    for sample in range(samples):
        walk = sample // SAMPLES
        if sample % SAMPLES == 0:
            rng, bits, at = np.random.default_rng(walk), mix(padded, walk + 1), [np.arange(len(hashes))]
            for step in range(STEPS - 1):
                at.append(at[-1] + ((bits[at[-1]] >> np.uint64(step)) & np.uint64(1)).view(np.int64))
        steps = np.arange(POSITIONS) * GAP + rng.integers(0, GAP, POSITIONS)
        moved = np.logical_and.reduce([at[b] > at[a] for a, b in zip(steps, steps[1:], strict=False)])
        own = np.flatnonzero(moved)
        key = np.full(len(own), sample, np.uint64)
        for step in steps:
            key = (key ^ padded[at[step][own]]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        yield key, own


@dataclass
class Index:
    """Keys of all items, with the item and the word that each begins at."""

    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    maybe: np.ndarray
    samples: int


def index_items(units: Units) -> Index:
    sizes = np.diff(units.first)
    needed = np.array([samples_for(n) if n >= LEAST_WORDS else 0 for n in sizes], int)
    items = np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.arange(len(items)) - units.first[items]
    samples, found = int(needed.max(initial=0)), []
    for sample, (keys, own) in enumerate(walk_keys(units.hashes, samples)):
        inside = (needed[items[own]] > sample) & (offsets[own] <= sizes[items[own]] - POSITIONS)
        found.append((keys[inside], items[own[inside]], offsets[own[inside]]))
    keys, items, offsets = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), items[:0], offsets[:0])
    order = np.argsort(keys)
    maybe = np.zeros(2**24, bool)
    maybe[keys >> np.uint64(40)] = True
    return Index(keys[order], items[order], offsets[order], maybe, samples)


def candidates(units: Units, index: Index, sizes: np.ndarray) -> np.ndarray:
    """Document, item, and first and last possible start of the item, of each
    place where a document shares a key with an item."""
    found = [np.zeros((0, 3), np.int64)]
    for keys, own in walk_keys(units.hashes, index.samples):
        at = np.flatnonzero(index.maybe[keys >> np.uint64(40)])
        low, high = (np.searchsorted(index.keys, keys[at], side) for side in ("left", "right"))
        hits = high - low
        which = np.arange(int(hits.sum())) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
        at = np.repeat(own[at], hits)
        found.append(np.stack([np.searchsorted(units.first, at, "right") - 1, index.items[which], at - index.offsets[which]], 1))
    hits = np.unique(np.concatenate(found), axis=0)
    new = np.ones(len(hits), bool)
    new[1:] = (hits[1:, :2] != hits[:-1, :2]).any(1) | (hits[1:, 2] - hits[:-1, 2] > sizes[hits[1:, 1]] // 4)
    begin = np.flatnonzero(new)
    return np.column_stack([hits[begin], hits[np.append(begin[1:], len(hits))[:len(begin)] - 1, 2]])


def least_distance(pattern: bytes, text: bytes) -> int:
    """The least edit distance of ``pattern`` to any part of ``text`` (a column
    of the distance matrix is held in the bits of two integers)."""
    m = len(pattern)
    full, last, where = (1 << m) - 1, 1 << (m - 1), {}
    for k, byte in enumerate(pattern):
        where[byte] = where.get(byte, 0) | 1 << k
    up, down, score, best = full, 0, m, m
    for byte in text:
        equal = where.get(byte, 0)
        across = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(across | up)), up & across
        score += (rise & last > 0) - (fall & last > 0)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        vertical = equal | down
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
    return best


def search(batches, ids: list, texts: list[str], percent: int) -> Iterator[pa.RecordBatch]:
    listed = units_of(pa.array(texts, pa.string()))
    index, sizes = index_items(listed), np.diff(listed.first)
    patterns = [listed.part(a, b) for a, b in zip(listed.first, listed.first[1:], strict=False)]
    for batch in slices(batches, max_bytes=1_000_000):
        units, best = units_of(batch.column("text")), {}
        for row, item, start, end in candidates(units, index, sizes).tolist():
            pattern, slack = patterns[item], int(sizes[item]) // 4 + 2
            allowed = len(pattern) * (100 - percent) // 100
            if best.get((row, item), allowed + 1) == 0:
                continue
            part = units.part(max(start - slack, int(units.first[row])), min(end + int(sizes[item]) + slack, int(units.first[row + 1])))
            distance = 0 if pattern in part else least_distance(pattern, part)
            if distance <= allowed:
                best[row, item] = min(distance, best.get((row, item), distance))
        if best:
            rows, items = np.array(list(best)).T
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(rows)), "item_id": pa.array([ids[k] for k in items], pa.int64()),
                "distance": pa.array(best.values(), pa.int32()), "length": pa.array([len(patterns[k]) for k in items], pa.int32())})


def find_leaks(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``item_id``, ``distance`` and ``length`` of each benchmark item
    that a document holds.

    Texts compare as bytes, with A-Z as a-z and words joined by one space.  An
    item is held when its edit distance to some part of the document is at most
    ``100 - percent`` per cent of its length.  Null or empty documents hold none,
    and null or empty items or those under five words are in none; characters of
    scripts without spaces count as words.  Repeated rows give repeated results.
    Candidates are found with the recall ``RECALL`` even where half of an item's
    words have a typo.  Items are searched in blocks of bounded size, and the
    driver holds one block at a time.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = 1 + items.count() // BLOCK
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids, texts = [r.item_id for r in rows], [r.text for r in rows]
        part = documents.select("doc_id", "text").mapInArrow(
            lambda batches, ids=ids, texts=texts: search(batches, ids, texts, percent),
            "doc_id long, item_id long, distance int, length int")
        part = stored(part, "leaks") if blocks > 1 else part
        found = part if found is None else found.unionByName(part)
    return found


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items in every document that holds any."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
