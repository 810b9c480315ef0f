"""Collocations against a version that counts every phrase by itself."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from arcmirror.llm.collocations import collocations, phrase_counts

SCHEMA = "doc_id long, text string, lang string, n string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def by_hand(documents: list[tuple], least: int, top: int) -> list[tuple]:
    """All phrases of each language, counted one length at a time."""
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in documents:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[k:k + size]) for size in range(1, 6) for k in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]], totals[lang], score))
        out += [(lang, rank, row[2].decode(), *row[3:]) for rank, row in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts():
    """Invented word salad with fixed phrases, odd separators and repeated rows."""
    rng = np.random.default_rng(5)
    words = ["a", "b", "c", "The", "the", "é", "É", "3.14", "x-y", "z z", "😀", "(q", "w"]
    fixed = ["new york city hall", "new york", "a a a a a a", "b.b", "rare one two three four five six"]
    for k in range(400):
        parts = [str(rng.choice(fixed)) if rng.random() < 0.2 else str(rng.choice(words)) for _ in range(rng.integers(0, 60))]
        yield k, "".join(part + str(rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "\x0b"])) for part in parts), ["en", "fr", None, "und"][k % 4], "x"


@pytest.mark.parametrize("least, top", [(1, 50), (7, 2000), (40, 2000)])
def test_same_as_counting_every_phrase(spark, least, top):
    rows = list(made_up_texts())
    rows += rows[:9] + [(900, None, "en", None), (901, "", "es", None), (902, "word " * 40_000, "de", None), (903, "long" * 50_000, "de", None)]
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(7), least, top).collect()
    assert sorted(tuple(r) for r in found) == by_hand(rows, least, top)


def test_stored_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang", "source")
    assert sorted(tuple(r) for r in collocations(documents, 5).collect()) == by_hand([tuple(r) for r in documents.collect()], 5, 2000)


def test_scores_beyond_64_bits(spark, monkeypatch):
    """Counts of a very large corpus, put in place of those of its texts."""
    big = 3 * 10**12
    made = [("en", 0, "", 10**13), ("en", 1, "a", big), ("en", 1, "b", big + 1), ("en", 2, "a b", big - 7)]
    monkeypatch.setattr("arcmirror.llm.collocations.phrase_counts", lambda *_: spark.createDataFrame(made, "lang string, size int, phrase string, a long"))
    row = collocations(spark.createDataFrame([], SCHEMA)).first()
    assert row.score == 1000 * (big - 7) * 10**13 // (big * (big + 1))


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert phrase_counts(spark.createDataFrame([(1, "one", None, None)], SCHEMA), 1).count() == 2
