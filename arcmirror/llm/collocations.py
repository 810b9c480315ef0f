"""Finding phrases whose words occur together more often than chance explains.

Only the longest windows are counted: each word with the four that follow it in
its piece of text, padded with nulls where the piece ends.  A ROLLUP over these
columns sums the counts of shorter and shorter prefixes, which are the counts of
all shorter phrases, as every occurrence of a phrase starts one window.

A phrase is never more frequent than two or three neighbouring words in it.  So
two passes count pairs and then triples by hash, and windows end (are padded)
where the next word would make too rare a one.  That loses no phrase, and most
windows become short and few.  Bitmaps of fixed size tell what may be frequent; in
a corpus with more frequent pairs than they have bits, fewer windows are cut
short and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arcmirror.llm.arrays import LOWER, Words, mix, slices, span_hashes, text_buffer
from arcmirror.llm.bitmaps import BITS, bitmap_of, is_set
from arcmirror.llm.storage import stored
from arcmirror.operators.common import bounded_broadcast
from arcmirror.sources.tables import read_table

#: Words of the longest phrase.
LONGEST = 5
#: Hashes that a task gathers before it passes on their counts.
GATHERED = 3_000_000

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]


def pieces_of(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The lower-cased words of all texts, and a flag for each word that the next
    one follows in the same piece."""
    data, offsets = text_buffer(texts)
    data = LOWER[data]
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = GAPS[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | edge[1:])) + 1
    words = Words(data, starts, ends, np.searchsorted(starts, offsets), span_hashes(data, starts, ends))
    piece = np.cumsum(BREAKS[data], dtype=np.int64)[starts] if len(starts) else starts
    joined = np.zeros(len(starts), bool)
    joined[:-1] = piece[1:] == piece[:-1]
    joined[words.first[1:][words.first[1:] > 0] - 1] = False
    return words, joined


def _bits(words: Words, size: int) -> np.ndarray:
    """The bit that stands for each word and the ``size - 1`` after it."""
    key = words.hashes
    for k in range(1, size):
        key = mix(key * np.uint64(3) + np.roll(words.hashes, -k), k)
    return key >> np.uint64(64 - BITS)


def _starts(words: Words, joined: np.ndarray, bitmaps: list[np.ndarray]) -> list[np.ndarray]:
    """For each size from 1 on, a flag for each word that starts a window of that
    size in its piece whose parts may all be frequent.  The last size is one more
    than ``bitmaps`` covers (pairs, triples)."""
    flags = [np.ones(len(joined), bool), joined]
    for size, bitmap in enumerate(bitmaps, 2):
        bit = _bits(words, size)
        known = flags[-1] & is_set(bitmap, bit)
        flags[-1] = known
        flags.append(known & np.append(known[1:], False))
    return flags


def part_counts(batches, bitmaps: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each bit of the next bitmap occurs."""
    gathered, total = [], 0

    def counted() -> pa.RecordBatch:
        bit, n = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.record_batch({"bit": bit.astype(np.int32), "n": n.astype(np.int32)})

    for batch in slices(batches):
        words, joined = pieces_of(batch.column("text"))
        gathered.append(_bits(words, len(bitmaps) + 2)[_starts(words, joined, bitmaps)[-1]].astype(np.uint32))
        total += len(gathered[-1])
        if total >= GATHERED:
            yield counted()
            gathered, total = [], 0
    if total:
        yield counted()


def frequent_parts(texts: DataFrame, least: int, bitmaps: list[np.ndarray]) -> np.ndarray:
    """The bitmap of pairs (or, given theirs, of triples) that may occur ``least``
    times or more."""
    counts = texts.select("text").mapInArrow(lambda batches: part_counts(batches, bitmaps), "bit int, n int").groupBy("bit").agg(F.sum("n").alias("n"))
    return bitmap_of(stored(counts.where(F.col("n") >= least).select("bit"), "frequent-parts"))


def _texts(words: Words, at: np.ndarray, valid: np.ndarray) -> pa.Array:
    """The words at the positions ``at``, null where not ``valid``."""
    at = np.where(valid, at, 0)
    lengths = np.where(valid, words.ends[at] - words.starts[at], 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    inner = np.arange(offsets[-1]) + np.repeat(words.starts[at] - offsets[:-1], lengths)
    found = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(words.data[inner])])
    return pc.if_else(pa.array(valid), found, None)


def window_counts(batches, bitmaps: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The distinct windows of each slice of texts, and how often they occur."""
    for batch in slices(batches):
        words, joined = pieces_of(batch.column("text"))
        if not len(words.starts):
            continue
        langs = batch.column("lang").dictionary_encode()
        flags = _starts(words, joined, bitmaps)[:-1]
        total, size = len(words.starts), np.ones(len(words.starts), np.int64)
        key = words.hashes + mix(np.asarray(langs.indices).astype(np.uint64))[words.rows]
        goes_on = np.ones(total, bool)
        for k in range(1, LONGEST):
            part = min(k, len(flags) - 1)
            goes_on[:total - k + part] &= flags[part][k - part:]
            goes_on[total - k + part:] = False
            size += goes_on
            there = np.flatnonzero(goes_on)
            key[there] = mix(key[there] * np.uint64(3) + words.hashes[there + k], k)
        _, at, n = np.unique(key, return_index=True, return_counts=True)
        yield pa.record_batch({
            "lang": batch.column("lang").take(pa.array(words.rows[at])),
            **{name: _texts(words, at + k, size[at] > k) for k, name in enumerate(COLUMNS)}, "n": n})


def phrase_counts(documents: DataFrame, least: int = 100) -> DataFrame:
    """``lang``, ``size`` (words), ``phrase`` (joined by spaces) and ``a``, how often
    it occurs, for every phrase of up to five words that occurs ``least`` times or
    more in its language.  Each language also has a row of size 0 with the number
    of all its words."""
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    bitmaps: list[np.ndarray] = []
    for _ in ("pairs", "triples"):
        bitmaps.append(frequent_parts(texts, least, bitmaps))
    windows = texts.mapInArrow(lambda batches: window_counts(batches, bitmaps), f"lang string, {', '.join(f'{c} string' for c in COLUMNS)}, n long")
    longest = windows.groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))
    size = sum(F.col(c).isNotNull().cast("int") for c in COLUMNS)
    # A padded window also fills the levels beyond its length; only the level of
    # a prefix's own length sums all windows that start with it.
    summed = longest.rollup("lang", *COLUMNS).agg(F.sum("n").alias("a"), F.grouping_id().alias("level"))
    return (summed.withColumn("size", size).where(F.expr(f"level = shiftleft(1, {LONGEST} - size) - 1"))
            .where((F.col("a") >= least) | (F.col("size") == 0))
            .select("lang", "size", F.concat_ws(" ", *COLUMNS).alias("phrase"), "a"))


def collocations(documents: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words of each language: ``lang``, ``rank``
    (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase of ``a`` occurrences is cut into two parts that occur ``l`` and ``r``
    times among ``n`` words; the score is 1000 * a * n / (l * r), rounded down, at
    the cut where it is lowest (the first of these).  Phrases that occur only
    inside one longer phrase give way to it.  Ties go to the more frequent phrase,
    then to the first in byte order.

    Words end at spaces and tabs, pieces at line breaks and ``.,;:!?``; A-Z count
    as a-z.  A null text is empty, a null ``lang`` is 'und'.  Repeated rows count
    each time; other columns don't matter.
    """
    counts = stored(phrase_counts(documents, least), "phrase-counts")
    totals = bounded_broadcast(counts.where("size = 0").select("lang", F.col("a").alias("n")))
    phrases = counts.where("size > 0").select("lang", "phrase", "a")
    candidates = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start, length) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    # Where a longer phrase is as frequent, so is one that is longer by one word.
    inner = (candidates.where("size > 2").select("lang", "a", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (candidates.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")))
    cuts = (kept.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
            .join(phrases.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
            .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"]).join(totals, "lang"))
    a, n, l, r = (F.col(c).cast("decimal(19,0)") for c in "anlr")
    scored = cuts.withColumn("top", F.lit(1000).cast("decimal(4,0)") * a * n).withColumn("bottom", l * r).withColumn("score", F.expr("top div bottom"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("*", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the stored documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
