"""Passage removal against a version that compares every window."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from arcmirror.llm.passages import PARTS, remove_repeated_passages, repeated_positions

SCHEMA = "doc_id long, text string, row string, hits int"


def by_brute_force(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[k:k + window]) for w in split for k in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, split, strict=True):
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(k, k + window)}
        out.append((doc_id, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [1, 2, 7, 35])
def test_same_as_brute_force(spark, window):
    rng = random.Random(window)
    word = lambda: rng.choice("a b é ab ba aaa über x y".split(" ")) + rng.choice(["", str(rng.randrange(40))])
    shared = [[word() for _ in range(n)] for n in (window - 1, window, window + 1, 3 * window)]
    rows = []
    for k in range(40):
        parts = [[word() for _ in range(rng.randrange(2 * window))] for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(shared))
        rows.append((k, rng.choice([" ", "\n", " \t "]).join(w for part in parts for w in part)))
    rows += [(100, None), (101, ""), (102, " \n "), (103, "z " * 5 * window), (104, rows[0][1]), (0, rows[0][1]), (0, "other text")]
    got = remove_repeated_passages(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA), window)
    assert sorted(map(tuple, got.collect()), key=str) == by_brute_force(rows, window)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_windows_are_compared_in_parts(spark):
    found = spark.range(400).selectExpr("id % 100 as hash", "id % 100 - 50 as check", "id div 100 as row", "cast(id % 100 as int) as pos")
    found = found.unionByName(spark.range(1000, 1100).selectExpr("id as hash", "id as check", "9L as row", "cast(id as int) as pos"))
    parts = [{(r.row, pos) for r in repeated_positions(found, part).collect() for pos in r.hits} for part in range(PARTS)]
    assert set().union(*parts) == {(row, pos) for row in range(4) for pos in range(100)}
    assert sum(map(len, parts)) == 400 and max(map(len, parts)) < 300
