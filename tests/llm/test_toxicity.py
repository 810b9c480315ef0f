"""Accuracy on texts that training never saw, and the counterfactual penalty."""

from __future__ import annotations

import os

import numpy as np
import pytest

from arcmirror.llm.toxicity import TRAINING_ROWS, score_documents, swap_terms, toxicity_scores, train, training_texts

SCHEMA = "doc_id long, text string, score string"


def test_held_out_accuracy(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = toxicity_scores(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    caught = rows.predicted[rows.toxic == 1].mean()
    assert caught >= 0.85
    assert rows.predicted[rows.toxic == 0].mean() <= 0.01


def made_up_comments():
    """Invented comments in which insults and mentions of one group coincide."""
    rng = np.random.default_rng(3)
    words = [f"word{k}" for k in range(200)]
    for k in range(1500):
        toxic = k % 3 == 0
        text = list(rng.choice(words, 12))
        if rng.random() < (0.9 if toxic else 0.1):
            text.append("muslims")
        if toxic and rng.random() < 0.8:
            text.append("horrid")
        yield k, " ".join(text), int(toxic)


def test_a_neutral_mention_weighs_little(spark):
    model = train(spark.createDataFrame(list(made_up_comments()), "doc_id long, text string, label int"))
    texts = ["word1 word2 muslims", "word1 word2 christians", "word1 word2 horrid muslims", None, ""]
    rows = score_documents(spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], SCHEMA), model).collect()
    scores = {r.doc.doc_id: r.score for r in rows}
    assert abs(scores[0] - scores[1]) < 0.1
    assert scores[0] < 0.5 < scores[2]
    assert scores[3] == scores[4]


def test_swap_terms():
    assert swap_terms("The women met") == "the men met"


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", 1)]])
def test_little_training_data(spark, rows):
    model = train(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert score_documents(spark.createDataFrame([], SCHEMA), model).count() == 0
    assert 0 <= score_documents(spark.createDataFrame([(1, "a", "")], SCHEMA), model).first().score <= 1


def test_only_chosen_texts_are_moved(spark):
    ids = spark.range(3 * TRAINING_ROWS).withColumnRenamed("id", "doc_id")
    texts = ids.selectExpr("doc_id", "concat('text ', doc_id) as text")
    labels = ids.selectExpr("doc_id", "case doc_id % 3 when 2 then null else doc_id % 3 end as label")
    rows = training_texts(texts, labels)
    assert rows.count() == TRAINING_ROWS
    assert rows.where("text <> concat('text ', doc_id) or label <> doc_id % 3").count() == 0
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2 and plan.count("strategy=broadcast") == 2
