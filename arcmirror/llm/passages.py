"""Removing passages that repeat anywhere in a corpus.

A passage is a window of consecutive words.  The search doubles the window
length: only windows that repeat at one length are extended to twice that
length, until the full length is reached or none survive.  Below the full
length, one short window stands for each passage: that of minimum hash among
those inside it.  Equal passages choose equal short windows, so no repeat is
missed, while only about one word in fourteen sends a row through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.arrays import Words, join_words, mix, slices, sliding, window_hashes, words_of
from arcmirror.llm.storage import stored
from arcmirror.sources.tables import read_table

NONE = np.uint64(2**64 - 1)
#: Windows are compared in this many parts, one after another, which bounds the
#: shuffle files that exist at a time.
PARTS = 2


def _marks(words: Words, hits: pa.Array) -> np.ndarray:
    """A flag for each word that a document's list of positions names."""
    marks = np.zeros(len(words.starts) + 1, bool)
    hits = hits.cast(pa.list_(pa.int64()))
    sizes = np.asarray(hits.value_lengths().fill_null(0))
    marks[np.repeat(words.first[:-1], sizes) + np.asarray(hits.flatten())] = True
    return marks[:-1]


def chosen_windows(batches, window: int, length: int, before: int) -> Iterator[pa.RecordBatch]:
    """The hash and position of the short windows that stand for passages.

    ``before`` is the length at which the positions in ``hits`` repeat (0: no
    such column, every passage is a candidate)."""
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        total, inside = len(words.starts), window - length + 1
        alive = np.zeros(total, bool)
        alive[words.windows(window)] = True
        if before and total:
            near = np.concatenate([_marks(words, batch.column("hits")), np.zeros(window - before, bool)])
            alive &= sliding(np.maximum, near, window - before + 1)
        if not alive.any():
            continue
        hashes = np.full(total + inside - 1, NONE)
        short = words.windows(length)
        hashes[short] = window_hashes(words.hashes, length)[short]
        least = np.where(alive, sliding(np.minimum, hashes, inside), np.uint64(0))
        most = sliding(np.maximum, np.concatenate([np.zeros(inside - 1, np.uint64), least]), inside)
        at = np.flatnonzero((most == hashes[:total]) & (most > 0))
        rows = words.rows[at]
        check = window_hashes(mix(words.hashes, 5), length)[at]
        yield pa.record_batch({
            "hash": hashes[at].view(np.int64), "check": check.view(np.int64),
            "row": batch.column("row").take(pa.array(rows)), "pos": (at - words.first[rows]).astype(np.int32)})


def without_hits(batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        starts = np.concatenate([np.zeros(window - 1, bool), _marks(words, batch.column("hits"))])
        covered = sliding(np.maximum, starts, window)
        removed = np.concatenate([[0], np.cumsum(covered)])[words.first]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "text": join_words(words, ~covered),
            "n_words": np.diff(words.first).astype(np.int64), "n_removed": np.diff(removed).astype(np.int64)})


def repeated_positions(found: DataFrame, part: int) -> DataFrame:
    """The positions in each row of the windows in ``found`` that occur more than
    once, for one part of all hashes."""
    own = found.where(F.pmod("check", F.lit(PARTS)) == part)
    # Stored, so that both sides of the join are plain shuffles and a
    # passage with a large share of all rows can be split over tasks.
    repeated = stored(own.groupBy("hash", "check").count().where("count > 1").drop("count"), "passage-repeats")
    return stored(own.join(repeated, ["hash", "check"]).groupBy("row").agg(F.collect_set("pos").alias("hits")), "passage-hits")


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id``, ``text`` (the kept words joined by one space), ``n_words`` and
    ``n_removed`` of each row.

    Every word inside a window of ``window`` words that starts anywhere else
    too, in the same document or another, is removed; no copy is spared.
    Windows are judged on the input.  Repeated rows count as copies.  A null or
    empty text has no words; other columns are left out.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    hits, before = None, 0
    for length in dict.fromkeys([-(-window // 4), -(-window // 2), window]):
        texts = documents.select("row", "text")
        if before:
            texts = texts.join(hits, "row")
        found = stored(texts.mapInArrow(
            lambda batches, length=length, before=before: chosen_windows(batches, window, length, before),
            "hash long, check long, row long, pos int"), "passage-windows")
        hits = repeated_positions(found, 0)
        for part in range(1, PARTS):
            hits = hits.unionByName(repeated_positions(found, part))
        hits = hits.groupBy("row").agg(F.flatten(F.collect_list("hits")).alias("hits"))
        before = length
    return documents.join(hits, "row", "left").mapInArrow(
        lambda batches: without_hits(batches, window), "doc_id long, text string, n_words long, n_removed long")


def kept_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document and a digest of what is left of it."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
