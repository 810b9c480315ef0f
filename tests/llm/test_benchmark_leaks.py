"""Leak search against an exhaustive search by edit distance."""

from __future__ import annotations

import random

from arcmirror.llm import benchmark_leaks
from arcmirror.llm.benchmark_leaks import find_leaks, least_distance

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id int"


def edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_least_distance():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (bytes(rng.choices(b"abc", k=rng.randrange(1, 70))) for _ in range(2))
        assert least_distance(a, b) == edit_distance(a, b)


def test_finds_edited_items_and_nothing_else(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("aeiounrstlm", k=rng.randrange(2, 9))) for _ in range(2000)]
    text = lambda n: [rng.choice(["the", "of", rng.choice(vocabulary)]) for _ in range(n)]
    items = [(k, text(rng.randrange(12, 90))) for k in range(60)]
    docs, held = [], set()
    for k in range(400):
        words = text(rng.randrange(200))
        if k % 2:
            item, part = rng.choice(items)
            part = list(part)
            for _ in range(len(part) // 12):
                at = rng.randrange(len(part))
                part[at:at + 1] = rng.choice([[], text(1), [part[at], *text(1)]])
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
            held.add((k, item))
        docs.append((k, " ".join(words).title(), "x"))
    docs += [(1000, None, None), (1001, "", None), docs[1]]
    given = [(k, " ".join(w), 1) for k, w in items] + [(70, None, 1), (71, "", 1), (72, "the of", 1)]
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(given, ITEMS)).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert len(found & held) >= 0.97 * len(held)
    for doc_id, item in found - held:
        pattern = " ".join(dict(items)[item])
        assert edit_distance(pattern, docs[doc_id][1].lower()) <= 0.2 * len(pattern)


def test_finds_items_with_typos(spark):
    """A typo in a third or a half of the words; all texts are made up for the test."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeiounrstlm", k=rng.randrange(4, 10))) for _ in range(2000)]
    text = lambda n: [rng.choice(["the", "of", *rng.choices(vocabulary, k=4)]) for _ in range(n)]
    items, docs, held = [text(rng.randrange(20, 80)) for _ in range(100)], [], set()
    for k in range(600):
        item = k % 100
        part = list(items[item])
        for at in rng.sample(range(len(part)), len(part) // (2 + k % 2)):
            letter = rng.randrange(len(part[at]))
            part[at] = part[at][:letter] + rng.choice(["", "x", "y" + part[at][letter]]) + part[at][letter + 1:]
        docs.append((k, " ".join(text(rng.randrange(90)) + part + text(rng.randrange(90))), ""))
        pattern = " ".join(items[item]).encode()
        if least_distance(pattern, docs[-1][1].encode()) <= len(pattern) // 5:
            held.add((k, item))
    given = spark.createDataFrame([(k, " ".join(w), 0) for k, w in enumerate(items)], ITEMS)
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(docs, DOCS), given).collect()}
    assert len(held) > 500 and len(found & held) >= 0.95 * len(held)


def test_text_without_spaces(spark):
    signs = [chr(0x4E00 + 37 * k) for k in range(300)]
    item = "".join(signs[:40])
    docs = [(1, "".join(signs[100:160]) + item[:20] + "一" + item[21:] + "".join(signs[200:230]), ""), (2, "".join(signs[60:200]), ""),
            (3, "word " + item + " word", "")]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(7, item, 0)], ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (3, 7)}


def test_blocks_of_items(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK", 2)
    items = [(k, " ".join(f"w{k}x{j}" for j in range(30)), 0) for k in range(7)]
    docs = [(k, "Before " + text + " after", "") for k, text, _ in items]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(k, k, 0) for k in range(7)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert find_leaks(docs, items).count() == 0
    assert find_leaks(spark.createDataFrame([(1, "some text", "")], DOCS), items).count() == 0
