"""Fill-in-the-middle outputs against a line-by-line version."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from arcmirror.llm.fill_middle import SkipList, fill_in_middle, restored

TEXTS = [None, "", "\n", "\n\n\n", "one line", "two\nlines", "ends\n", "é\nüß\n\n漢字\n😀 x", " \n\t\n", "has <P> in it\nb", "a <\nP> b\n<\nS>",
         "same\nsame\nsame\n", "a" * 50_000 + "\n" + "b\n" * 30_000]


def by_hand(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(k % (len(units) + 1) for k in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 50:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_round_trip(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "x") for k in range(8 * len(TEXTS))]
    documents = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, output string")
    found = fill_in_middle(documents).withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(tuple(r)[:-1] for r in found) == sorted(by_hand(k, text) for k, text, _ in rows + rows[:3])
    assert {r.doc_id: r.text for r in found} == {k: text or "" for k, text, _ in rows}


def test_share_of_rearranged_texts(spark):
    documents = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r.form: r["count"] for r in fill_in_middle(documents, percent=40, suffix_first=25).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 1200) < 100 and abs(forms["spm"] - 200) < 60
    assert fill_in_middle(documents.limit(0)).count() == 0


def test_skip_list_reaches_every_rank():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 31, 32, 33, 1000):
        widths = np.stack([np.ones(size, np.int64), rng.integers(0, 9, size), rng.integers(1, 30, size)], axis=1)
        want = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(widths, axis=0)])
        assert (SkipList.over(widths).reach(np.arange(size + 1)) == want).all()
