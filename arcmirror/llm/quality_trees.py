"""Deciding which documents are worth keeping, from statistics of their texts.

Two plain rules drop texts that are very short or mostly repeat themselves.
Gradient-boosted trees, trained on labelled documents, judge the rest.  For some
statistics the verdict may only get worse as they grow: a text never gains by
more symbols, repeats or capitals.  Trained trees are flat arrays of nodes, so a
whole slice of documents walks down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.arrays import Words, mix, slices, sliding, span_hashes, text_buffer, window_hashes, words_of
from arcmirror.sources.tables import read_table

#: Labelled documents used for training at most.
TRAINING_ROWS = 20_000
#: Words of a window whose repetition in a text counts as repeated.
REPEAT_WINDOW = 8
#: Texts with fewer words fail, and so do those with a larger percentage of repeated words.
LEAST_WORDS, MOST_REPEATED = 20, 30

#: Each feature, and -1 where the score must not rise as it grows.
FEATURES = {
    "log_words": 0, "word_length": 0, "line_words": 0, "distinct_words": 0, "digits": 0, "signs": 0,
    "symbols": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": -1,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _flags(signs: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(signs))


SYMBOLS, DIGITS, CAPITALS = _flags(b"#*$%&|<>"), _flags(b"0123456789"), _flags(bytes(range(65, 91)))
SIGNS = _flags(b"!\"'()+,-./:;=?@[\\]^_`{}~")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the keys that occur twice or more, and of all but the first of each."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, later


def repeated_words(words: Words) -> np.ndarray:
    """A flag for each word inside a window that its text holds twice or more."""
    at = words.windows(REPEAT_WINDOW)
    shared, _ = _repeats(window_hashes(words.hashes, REPEAT_WINDOW)[at] + mix(words.rows[at].astype(np.uint64)))
    starts = np.zeros(len(words.starts) + REPEAT_WINDOW - 1, bool)
    starts[at[shared] + REPEAT_WINDOW - 1] = True
    return sliding(np.maximum, starts, REPEAT_WINDOW)


def repeated_lines(words: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the lines that hold a word, and those equal to an earlier one."""
    edge = np.zeros(len(words.data) + 1, bool)
    edge[1:] = words.data == 10
    edge[offsets] = True
    starts = np.flatnonzero(edge[:-1])
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == 10) if len(starts) else ends[:0]
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    step = 20_000
    hashes = np.concatenate([span_hashes(words.data, starts[k:k + step], ends[k:k + step]) for k in range(0, max(len(starts), 1), step)])
    rows = np.searchsorted(offsets, starts, "right") - 1
    _, later = _repeats(hashes + mix(rows.astype(np.uint64)))
    size = len(offsets) - 1
    return np.bincount(rows, minlength=size), np.bincount(rows[later], minlength=size)


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The counts (``COUNTS``) and the features (``FEATURES``) of each text, in columns."""
    data, offsets = text_buffer(texts)
    words = words_of(texts)

    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    n = np.diff(words.first)
    long = words.ends - words.starts
    chars = total(long, words.first) - total((data & 0xC0) == 0x80, offsets)
    symbols, digits, capitals, signs = (total(kind[data], offsets) for kind in (SYMBOLS, DIGITS, CAPITALS, SIGNS))
    letters = total(CAPITALS[data & 0xDF], offsets)
    lines, later = repeated_lines(words, offsets)
    repeated = total(repeated_words(words), words.first)
    _, again = _repeats(words.hashes + mix(words.rows.astype(np.uint64)))
    some, some_chars = np.maximum(n, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(n), chars / some, n / np.maximum(lines, 1), 1 - total(again, words.first) / some, digits / some_chars, signs / some,
        symbols / some, later / np.maximum(lines, 1), repeated / some, capitals / np.maximum(letters, 1)], axis=1)
    return np.stack([n, chars, symbols, later, repeated], axis=1), features


@dataclass
class Trees:
    """All trees' nodes in one set of arrays.  A node sends a row to ``child`` if
    its ``feature`` is at most ``limit``, else to the node after that; a leaf is
    its own child (its limit is infinite) and adds its ``value``."""

    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability that each row is worth keeping."""
        logit = np.full(len(features), self.base)
        rows = np.arange(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                node = self.child[node] + (features[rows, self.feature[node]] > self.limit[node])
            logit += self.value[node]
        return 1 / (1 + np.exp(-logit))


def _best_split(binned, slope, curve, rows, bounds, shrink, least) -> tuple | None:
    """The split of most gain that keeps the order of constrained features:
    (gain, feature, bin, left value, right value)."""
    best = None
    for k, order in enumerate(FEATURES.values()):
        g, h, c = (np.cumsum(np.bincount(binned[rows, k], w)) for w in (slope[rows], curve[rows], np.ones(len(rows))))
        left, right = -g / (h + shrink), -(g[-1] - g) / (h[-1] - h + shrink)
        left, right = np.clip(left, *bounds), np.clip(right, *bounds)
        gain = -(g * left + 0.5 * (h + shrink) * left**2 + (g[-1] - g) * right + 0.5 * (h[-1] - h + shrink) * right**2)
        allowed = (c >= least) & (c[-1] - c >= least) & (order * (right - left) >= 0)
        if allowed.any():
            at = int(np.argmax(np.where(allowed, gain, -np.inf)))
            if best is None or gain[at] > best[0]:
                best = gain[at], k, at, left[at], right[at]
    return best


def fit(features: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2,
        shrink: float = 1.0, least: int = 5, bins: int = 128) -> Trees:
    """Boosts regression trees on the logistic loss.

    Where a constrained feature splits a node, the middle of both values bounds
    everything below, so no deeper split can turn the order round."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(mean / (1 - mean)))
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, bins))) if len(column) else np.zeros(0) for column in features.T]
    binned = np.stack([np.searchsorted(limit, column) for limit, column in zip(limits, features.T)], axis=1)
    logit = np.full(len(labels), base)
    roots, nodes = [], []
    for _ in range(trees if len(labels) else 0):
        chance = 1 / (1 + np.exp(-logit))
        slope, curve = chance - labels, chance * (1 - chance)
        roots.append(len(nodes))
        nodes.append(None)
        whole = float(-slope.sum() / (curve.sum() + shrink))
        open_nodes = [(roots[-1], np.arange(len(labels)), (-4.0, 4.0), whole, 0)]
        while open_nodes:
            at, rows, (low, high), value, level = open_nodes.pop()
            split = _best_split(binned, slope, curve, rows, (low, high), shrink, least) if level < depth else None
            stay = -(slope[rows].sum() * value + 0.5 * (curve[rows].sum() + shrink) * value**2)
            if split is None or split[0] <= stay + 1e-6:
                nodes[at] = 0, np.inf, at, rate * value
                logit[rows] += rate * value
                continue
            _, k, cut, left, right = split
            order, middle = list(FEATURES.values())[k], (left + right) / 2
            nodes[at] = k, limits[k][cut], len(nodes), 0.0
            below = binned[rows, k] <= cut
            sides = {0: ((low, high), (low, high)), -1: ((middle, high), (low, middle)), 1: ((low, middle), (middle, high))}[order]
            open_nodes += [(len(nodes), rows[below], sides[0], left, level + 1), (len(nodes) + 1, rows[~below], sides[1], right, level + 1)]
            nodes += [None, None]
    feature, limit, child, value = (np.array(column) for column in zip(*nodes)) if nodes else [np.zeros(0)] * 4
    return Trees(np.array(roots, np.int64), feature.astype(np.int64), limit, child.astype(np.int64), value, depth, base)


def train(labelled: DataFrame) -> Trees:
    """Trees from ``text`` and ``label`` (1: worth keeping, 0: not; others are
    ignored).  The caller bounds the number of rows."""
    def described(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = statistics(batch.column("text"))[1]
            yield pa.record_batch({"label": batch.column("label"), "features": pa.FixedSizeListArray.from_arrays(found.ravel(), len(FEATURES)).cast(pa.list_(pa.float64()))})

    rows = (labelled.where("label in (0, 1)").select("text", F.col("label").cast("double").alias("label"))
            .mapInArrow(described, "label double, features array<double>").toArrow())
    features = np.concatenate([np.zeros(0), *(c.flatten() for c in rows["features"].chunks)]).reshape(-1, len(FEATURES))
    order = np.lexsort([*features.T, rows["label"].to_numpy()])
    return fit(features[order], rows["label"].to_numpy()[order])


def judge_documents(documents: DataFrame, model: Trees) -> DataFrame:
    """``doc_id``, the counts, ``score`` (0 to 1), ``base_failed`` and ``kept`` of
    each row.

    A null or empty text has no words and fails.  Repeated rows get equal
    verdicts; other columns are left out."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def judged(batches) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, features = statistics(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **dict(zip(COUNTS, counts.T)), "score": model.scores(features)})

    found = documents.select("doc_id", "text").mapInArrow(judged, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, score double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= 0.5))


def train_on_tables(spark: SparkSession, tables_dir: str) -> Trees:
    """Trees from the stored labels of quality, ``TRAINING_ROWS`` at most, chosen
    by a hash of ``doc_id``."""
    labels = (read_table(spark, tables_dir, "labels").where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return train(texts.join(F.broadcast(labels), "doc_id"))


def kept_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every stored document."""
    return judge_documents(read_table(spark, tables_dir, "documents"), train_on_tables(spark, tables_dir)).select(
        "doc_id", *COUNTS, "base_failed", "kept", "score")
