"""Scoring documents for toxicity without penalising mentions of groups.

A logistic regression over the words of a text and their beginnings.  Training
adds a counterfactual penalty: identity terms of labelled texts are swapped for
terms of another group, and every change that this makes to a score costs.  A
neutral mention of a group thus can't carry weight of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.arrays import mix, slices, span_hashes, words_of
from arcmirror.llm.storage import stored
from arcmirror.sources.tables import read_table

#: Terms that name groups of people; those of one line swap for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist"),
    ("black", "white", "asian", "latino"), ("africans", "europeans", "asians", "americans"), ("immigrants", "refugees", "locals"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)

#: Labelled texts used for training at most.
TRAINING_ROWS = 8_000
#: Bytes of the word beginnings that are features besides whole words.
BEGINNINGS = (4, 5, 6)
BITS = 22
#: Bytes that are dropped at the end of a word.
SIGNS = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"))
#: A feature is in this many training texts at least, and its number of toxic
#: ones is this many standard deviations from what chance gives.
LEAST_ROWS, LEAST_SURPRISE = 3, 4.5


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of all texts, and the first of each text."""
    words = words_of(texts, lower=True)
    last = np.maximum.accumulate(np.where(SIGNS[words.data], 0, np.arange(len(words.data))))
    ends = np.maximum(last[words.ends - 1] + 1, words.starts + 1)
    kinds = [span_hashes(words.data, words.starts, np.minimum(ends, words.starts + size)) for size in (2**40, *BEGINNINGS)]
    found = np.concatenate([mix(h, kind) >> np.uint64(64 - BITS) for kind, h in enumerate(kinds)]).view(np.int64)
    keys = np.unique(np.tile(words.rows, len(kinds)) << BITS | found)
    return keys & (2**BITS - 1), np.searchsorted(keys >> BITS, np.arange(len(texts) + 1))


def swap_terms(text: str, groups=IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next of its group."""
    swaps = {term: group[(k + 1) % len(group)] for group in groups for k, term in enumerate(group)}
    return " ".join(swaps.get(word, word) for word in text.lower().split())


@dataclass
class Model:
    """Weights of the features seen in training, and the bias."""

    ids: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        dense = np.zeros(2**BITS, np.float32)
        dense[self.ids] = self.weights
        sums = np.concatenate([[0.0], np.cumsum(dense[found], dtype=np.float64)])
        return 1 / (1 + np.exp(-np.clip(sums[first[1:]] - sums[first[:-1]] + self.bias, -500, 500)))


def fit(found: np.ndarray, first: np.ndarray, labels: np.ndarray, change: tuple[np.ndarray, np.ndarray, np.ndarray],
        penalty: float = 10.0, shrink: float = 1e-4, steps: int = 120) -> Model:
    """Full-batch training of the penalised regression (Adam).

    ``change``: for each swapped text, the row, feature and sign (+1 gained, -1
    lost) of what the swap changes."""
    rate = labels.mean() if len(labels) else 0.0
    seen, toxic = np.zeros(2**BITS), np.zeros(2**BITS)
    for k in range(len(labels)):
        own = found[first[k]:first[k + 1]]
        seen[own] += 1
        toxic[own] += labels[k]
    surprise = np.abs(toxic - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    common = np.flatnonzero((seen >= LEAST_ROWS) & (surprise >= LEAST_SURPRISE))
    place = np.full(2**BITS, -1, np.int32)
    place[common] = np.arange(len(common))
    used = np.flatnonzero(place[found] >= 0)
    rows, columns = np.searchsorted(first, used, "right") - 1, place[found[used]]
    known = place[change[1]] >= 0
    c_rows, c_columns, c_signs = change[0][known], place[change[1][known]], change[2][known]
    n, size = max(len(labels), 1), len(common) + 1
    weights, mean, spread = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        logits = np.bincount(rows, weights[columns], n) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - np.resize(labels, n)) / n
        slope = np.append(np.bincount(columns, error[rows], size - 1), error.sum())
        if len(c_rows):
            moved = np.bincount(c_rows, c_signs * weights[c_columns], n)
            slope[:-1] += 2 * penalty / n * np.bincount(c_columns, c_signs * moved[c_rows], size - 1)
        slope[:-1] += shrink * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return Model(common, weights[:-1].astype(np.float32), float(weights[-1]))


def sample_features(batches) -> Iterator[pa.RecordBatch]:
    """Features of labelled texts, and those that swapping identity terms adds
    or takes away."""
    terms = {term for group in IDENTITY_TERMS for term in group}
    for batch in slices(batches):
        texts = batch.column("text").fill_null("").to_pylist()
        swapped = [swap_terms(t) if not terms.isdisjoint(t.lower().split()) else t for t in texts]
        keys = []
        for side in (texts, swapped):
            found, first = features(pa.array(side, pa.string()))
            keys.append(np.repeat(np.arange(len(texts)), np.diff(first)) << BITS | found)
        out = {"label": batch.column("label")}
        for name, own in (("found", keys[0]), ("gained", np.setdiff1d(keys[1], keys[0], True)), ("lost", np.setdiff1d(keys[0], keys[1], True))):
            first = np.searchsorted(own >> BITS, np.arange(len(texts) + 1))
            out[name] = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(own & (2**BITS - 1), pa.int32()))
        yield pa.record_batch(out)


def sampled(labelled: DataFrame) -> DataFrame:
    """``TRAINING_ROWS`` rows at most, labelled 0 or 1, chosen by a hash of ``doc_id``."""
    return labelled.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)


def training_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of the rows that ``train`` chooses from the
    join of both tables.

    The choice is made among ids, so only the texts chosen are moved."""
    chosen = stored(sampled(texts.select("doc_id").join(labels, "doc_id")).select("doc_id").distinct(), "training-ids")
    texts, labels = (t.join(F.broadcast(chosen), "doc_id", "left_semi") for t in (texts, labels))
    return texts.join(labels, "doc_id").select("doc_id", "text", "label")


def train(labelled: DataFrame) -> Model:
    """A model from ``doc_id``, ``text`` and ``label`` (0 or 1; others ignored),
    fitted on ``TRAINING_ROWS`` rows at most, chosen by a hash of ``doc_id``."""
    sample = sampled(labelled.select("doc_id", "text", "label"))
    rows = (sample.select("text", F.col("label").cast("int").alias("label")).repartition(sample.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(sample_features, "label int, found array<int>, gained array<int>, lost array<int>").toArrow())
    labels = rows["label"].to_numpy().astype(float)

    def lists(name: str) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.concatenate([c.value_lengths().to_numpy() for c in rows[name].chunks] or [np.zeros(0, np.int64)])
        return np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks] or [np.zeros(0, np.int32)]), sizes

    (found, sizes), (gained, more), (lost, less) = lists("found"), lists("gained"), lists("lost")
    index = np.arange(len(labels))
    change = (np.concatenate([np.repeat(index, more), np.repeat(index, less)]), np.concatenate([gained, lost]),
              np.repeat([1.0, -1.0], [len(gained), len(lost)]))
    return fit(found, np.concatenate([[0], np.cumsum(sizes)]), labels, change)


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """All columns of ``documents`` in a struct ``doc``, and ``score`` (0 to 1).

    A null or empty text gets the score of a text without words."""
    kind = documents.schema.simpleString()

    def scored(batches):
        for batch in slices((pa.record_batch({"doc": b.to_struct_array(), "text": b.column(b.schema.get_field_index("text"))})
                             for b in batches)):
            yield pa.record_batch({"doc": batch.column("doc"), "score": model.scores(*features(batch.column("text")))})

    return documents.mapInArrow(scored, f"doc {kind}, score double")


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by id, that training never sees."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def train_on_tables(spark: SparkSession, tables_dir: str) -> Model:
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    texts = read_table(spark, tables_dir, "documents").where(~held_out()).select("doc_id", "text")
    return train(training_texts(texts, labels))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, from labels outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_documents(documents, train_on_tables(spark, tables_dir)).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
