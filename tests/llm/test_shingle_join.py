"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from arcmirror.llm import shingle_join

SCHEMA = "doc_id long, text string, n string, row int"


def by_all_pairs(rows, words=3, percent=90):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group, strict=True) if h == g) for g in group}
    return sorted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("tree_tokens", [1_500_000, 2_000])
def test_same_groups_as_all_pairs(spark, monkeypatch, tree_tokens):
    monkeypatch.setattr(shingle_join, "TREE_TOKENS", tree_tokens)
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    rows, k = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two"), (906, "a b c"), (907, "A b\tc")], 0
    common = [word() for _ in range(15)]
    for size in (9, 11, 12, 30, 60, 150, 400):
        base = [word() for _ in range(size)]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randrange(0, 2 + size // 40)):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[word()], [], [words[at], word()]])
            if rng.random() < 0.2:
                words += common
            rows.append((k, " ".join(words)))
            k += 1
            if rng.random() < 0.3:
                base = words
    rows += [rows[20], (500, rows[30][1])]
    got = shingle_join.near_duplicate_groups(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA))
    assert sorted(map(tuple, got.collect())) == by_all_pairs(rows)


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (3, 80), (1, 67)])
def test_lower_similarities_are_exact_too(spark, words, percent):
    rng = random.Random(4)
    rows = []
    for size in [*range(1, 30), *range(30, 300, 15)]:
        for _ in range(6):
            base = [f"w{rng.randrange(10**6)}" for _ in range(size + words - 1)]
            more = [f"w{rng.randrange(10**6)}" for _ in range(round(size * (100 - percent) / percent) + rng.randrange(-1, 2))]
            rows += [(len(rows), " ".join(base)), (len(rows) + 1, " ".join(base + more))]
    got = shingle_join.near_duplicate_groups(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA), words, percent)
    assert sorted(map(tuple, got.collect())) == by_all_pairs(rows, words, percent)


def test_runs_are_shared_at_every_size():
    """Of all ways to place the differences, the worst spreads them evenly."""
    for percent in range(shingle_join.LEAST_PERCENT, 100):
        for union in range(2, 400):
            differences = union * (100 - percent) // 100
            if differences:
                sizes = np.array([union - differences, union])
                fits = [length for length, heads in shingle_join.run_heads(sizes, percent)
                        if heads.min() > 0 and length * differences + length <= union]
                assert fits, (percent, union)


def test_small_blocks_stay_small_together(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TREE_TOKENS", 10_000)
    members = spark.range(4000).selectExpr("id as row", "id as set_id", "10L as n", "id div 2 as root")
    placed = shingle_join.places_of(members).selectExpr("set_id", "inline(places)").collect()
    blocks = Counter(r.block for r in placed)
    assert len(placed) == 4000
    assert 10 * max(blocks.values()) <= 5_000
    assert all(a.block == b.block for a, b in zip(*[iter(sorted(placed))] * 2, strict=True))


def test_empty_table(spark):
    assert shingle_join.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
