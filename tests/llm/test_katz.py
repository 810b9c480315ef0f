"""The backoff model against a dictionary version, and its normalisation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arcmirror.llm.katz import KatzModel, good_turing, score_texts


class Plain:
    """The same model over dictionaries."""

    def __init__(self, texts):
        sequences = [t.lower().split() + ["</s>"] for t in texts]
        self.one = Counter(w for s in sequences for w in s)
        self.two = Counter(p for s in sequences for p in zip(["</s>"] + s, s))
        self.total = sum(self.one.values())
        factors = good_turing(Counter(self.one.values()))
        kept = sum(n * factors.get(n, 1) for n in self.one.values())
        self.whole = self.total if kept < self.total - 1e-9 else self.total + 1
        self.unknown = (self.whole - kept) / self.whole
        self.single = lambda w: self.one[w] * factors.get(self.one[w], 1) / self.whole if w in self.one else self.unknown
        factors2 = good_turing(Counter(self.two.values()))
        self.after = {}
        for (u, w), n in self.two.items():
            self.after.setdefault(u, {})[w] = (n, n * factors2.get(n, 1))

    def p(self, u, w):
        known = self.after.get(u)
        if not known:
            return self.single(w)
        total, kept = sum(n for n, _ in known.values()), sum(k for _, k in known.values())
        total = total if kept < total - 1e-9 else total + 1
        if w in known:
            return known[w][1] / total
        return (total - kept) / total / (1 - sum(self.single(v) for v in known)) * self.single(w)


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_dictionary_version(spark, seed):
    rng = random.Random(seed)
    word = lambda: "w" + str(int(rng.paretovariate(0.7)))
    rows = [(k, " ".join(word() for _ in range(rng.randrange(60))).title()) for k in range(300)]
    rows += [(400, None), (401, ""), (402, "unheard of"), rows[3], rows[7]]
    held = lambda k: k % 5 == 2
    model = Plain([t or "" for k, t in rows if not held(k)])
    for u in ["</s>", "w1", "w2", "w3", "never"]:
        assert math.isclose(sum(model.p(u, w) for w in [*model.one, None]), 1, rel_tol=1e-9)
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    got = score_texts(table, F.col("doc_id") % 5 == 2).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        s = (texts[r.doc_id] or "").lower().split() + ["</s>"]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(s), model.total)
        assert r.n_known == sum(w in model.one for w in s)
        base = sum(math.log10((model.one[w] + 0.5) / (model.total + 0.5 * (len(model.one) + 1))) for w in s)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isclose(r.score, sum(math.log10(model.p(u, w)) for u, w in zip(["</s>"] + s, s)), rel_tol=1e-9)


def test_empty_and_unseen(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(empty, F.lit(False)).count() == 0
    only_held = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).first()
    assert (only_held.n_known, only_held.train_tokens, only_held.score) == (0, 0, 0.0)


def test_known_pairs_stay_in_the_jvm(spark):
    model = KatzModel(spark.createDataFrame([("a b a",), ("b a",)], "text string"))
    assert "MapInArrow" not in model.known_pairs(0)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in model.known_pairs(0)._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_of_texts_are_not_sorted(spark):
    model = KatzModel(spark.createDataFrame([("a b a",), ("b a",)], "text string"))
    pairs = spark.createDataFrame([(1, 2, 3, 1)], "row long, pair long, context long, n int")
    plan = model.look_up(pairs, 0)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan
    assert "Sort " not in plan


def test_contexts_that_free_nothing(spark):
    # "san" is followed by "jose" only, and too often for a discount.
    texts = ["san jose"] * 9 + [f"w{k} w{k % 7} san jose w{k % 3}" for k in range(40)]
    rows = [*enumerate(texts), (100, "san w1 jose unheard san jose"), (101, "jose san")]
    model = Plain(texts)
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100).collect()
    for r in got:
        s = dict(rows)[r.doc_id].split() + ["</s>"]
        assert math.isclose(r.score, sum(math.log10(model.p(u, w)) for u, w in zip(["</s>"] + s, s)), rel_tol=1e-9)
