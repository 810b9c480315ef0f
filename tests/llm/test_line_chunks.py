"""Repeated chunks of lines against a plain Python version."""

from __future__ import annotations

import random

from arcmirror.llm.line_chunks import mark_repeated_chunks, remove_repeated_chunks

SCHEMA = "doc_id long, text string, row string, gone int, lines int"


def test_repeats_go_and_the_first_stays(spark):
    rng = random.Random(5)
    shared = [[f"shared {k} {j}" for j in range(12)] for k in range(3)]
    rows = []
    for k in range(40):
        own = lambda n: [f"own {rng.random()}" for _ in range(n)]
        rows.append((k, "\n".join(own(rng.randrange(5)) + rng.choice(shared) + own(rng.randrange(5)))))
    rows += [(90, None), (91, ""), (92, "\n\n\n"), (93, "one line"), (94, rows[3][1]), (3, rows[3][1]), (95, "a\na\na\nb\na")]
    documents = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    seen, gone = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        lines = (text or "").split("\n")
        for k, chunk in enumerate(zip(lines, lines[1:])):
            if any(chunk) and chunk in seen:
                gone.setdefault((doc_id, text), set()).update((k, k + 1))
            seen.add(chunk)
    assert gone
    got = mark_repeated_chunks(documents).selectExpr("doc.doc_id", "doc.text", "gone").collect()
    assert len(got) == len(rows)
    for row in got:
        assert sorted(row.gone) == sorted(gone.get((row.doc_id, row.text), ()))
    cleaned = remove_repeated_chunks(documents)
    assert cleaned.columns == documents.columns
    for row in cleaned.where("doc_id in (90, 91, 92, 93)").collect():
        assert row.text == dict(rows)[row.doc_id]
    every = lambda texts: {line for text in texts for line in (text or "").split("\n")}
    assert every(r.text for r in cleaned.collect()) == every(r[1] for r in rows)


def test_short_runs_between_different_neighbours_go(spark):
    rng = random.Random(8)
    runs = [[f"run {k} line {j}" for j in range(2 + k % 4)] for k in range(60)]
    rows, own = [], {}
    for k in range(180):
        before, after = ([f"own {rng.random()}" for _ in range(rng.randrange(1, 4))] for _ in range(2))
        rows.append((k, "\n".join(before + runs[k % 60] + after), "x", 1, 2))
        own[k] = "\n".join(before + after)
    for row in remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).collect():
        assert row.text == (rows[row.doc_id][1] if row.doc_id < 60 else own[row.doc_id])


def test_an_inserted_line_stays_alone(spark):
    lines = [f"line {k}" for k in range(60)]
    texts = ["\n".join(lines), "\n".join(lines[:30] + ["new"] + lines[30:])]
    got = remove_repeated_chunks(spark.createDataFrame([(k, t, "", 0, 0) for k, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == {0: texts[0], 1: "new"}


def test_blank_lines_make_no_run(spark):
    texts = ["Title\n\n\nfirst", "Title\n\n\nsecond", "one\n\ntwo\n", "three\none\n\ntwo\n\nfour"]
    got = remove_repeated_chunks(spark.createDataFrame([(k, t, "", 0, 0) for k, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate([*texts[:3], "three\n\nfour"]))


def test_a_very_long_document(spark):
    pairs = [f"shared {k}\nline {k}" for k in range(100_000)]
    mixed = "\n".join(f"{pair}\nown {k}\nother {k}" for k, pair in enumerate(pairs))
    own = "\n".join(f"own {k}\nother {k}" for k in range(len(pairs)))
    rows = [(k, pair, "", 0, 0) for k, pair in enumerate(pairs)] + [(10**6, mixed, "", 0, 0)]
    got = remove_repeated_chunks(spark.createDataFrame(rows, SCHEMA)).where("doc_id = 1000000").first()
    assert got.text == own


def test_empty_table(spark):
    assert remove_repeated_chunks(spark.createDataFrame([], SCHEMA)).count() == 0
