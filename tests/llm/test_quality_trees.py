"""Document statistics against a plain version, monotonic trees, and accuracy
on labelled texts that training never saw."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arcmirror.llm.quality_trees import FEATURES, Trees, fit, judge_documents, train, train_on_tables

NO_TREES = Trees(np.zeros(0, np.int64), *[np.zeros(0, np.int64)] * 4, 0, 1.0)
TEXTS = [None, "", " \n ", "a", "é ü#\n\né ü#\n é ü#\n\t\né ü#", "x|y <b> $5 & 7%\r\nx|y <b> $5 & 7%\r\n", "one two three four five six seven eight " * 3,
         "a b c d e f g h i a b c d e f g h", "w " * 30_000, "\n".join(f"line {k % 50}" for k in range(20_000)), "x" * 300_000 + " y\n" * 3]


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for k, window in enumerate(windows) if often[window] > 1 for j in range(k, k + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts(spark):
    rows = [(k, text, "x") for k, text in enumerate(TEXTS + TEXTS[4:6])]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, score string"), NO_TREES)
    got = {r.doc_id: tuple(r)[1:6] + (r.base_failed,) for r in found.collect()}
    assert got == {k: counted(text) for k, text, _ in rows}
    assert all(r.kept != r.base_failed for r in found.collect())


def test_counts_of_stored_texts(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    got = {r.doc_id: tuple(r)[1:6] + (r.base_failed,) for r in judge_documents(documents, NO_TREES).collect()}
    assert got == {k: counted(text) for k, text in texts.items()}


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.integers(0, 10_000))
def test_constrained_features_never_raise_the_score(seed):
    rng = np.random.default_rng(seed)
    features = rng.random((300, len(FEATURES))).round(2)
    labels = (rng.random(300) < 0.2 + 0.6 * features[:, 6]).astype(float)
    model = fit(features, labels, trees=15)
    for k, order in enumerate(FEATURES.values()):
        if order:
            swept = np.repeat(rng.random((20, len(FEATURES))), 50, axis=0)
            swept[:, k] = np.tile(np.linspace(-0.1, 1.1, 50), 20)
            steps = np.diff(model.scores(swept).reshape(20, 50), axis=1)
            assert (order * steps >= -1e-12).all()


def test_held_out_accuracy(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    texts = spark.read.parquet(f"{tables}/documents.parquet").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = train(texts.where(~held_out).withColumnRenamed("quality", "label"))
    rows = judge_documents(texts.where(held_out), model).join(texts.select("doc_id", "quality"), "doc_id").toPandas()
    rows = rows[~rows.base_failed]
    assert rows.kept[rows.quality == 1].mean() >= 0.97
    assert rows.kept[rows.quality == 0].mean() <= 0.2


@pytest.mark.parametrize("rows", [[], [("a b", None), ("c", 1)], [("a", 0)] * 12])
def test_little_training_data(spark, rows):
    model = train(spark.createDataFrame(rows, "text string, label int"))
    assert ((0 < model.scores(np.zeros((2, len(FEATURES))))) & (model.scores(np.ones((2, len(FEATURES)))) < 1)).all()


def test_odd_tables(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    assert judge_documents(documents, train_on_tables(spark, odd)).count() == documents.count()
