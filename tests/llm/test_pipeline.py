"""The whole pipeline over small stored tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages(spark, name):
    tables = f"{os.environ['TEST_DATA_DIR']}/{name}"
    documents = docs = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = [docs.count()]
    for label, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), label.replace(" ", "-"))
        sizes.append(docs.count())
        if label != "byte-level BPE":
            assert docs.columns == documents.columns
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] > 0.5 * sizes[0]
    assert sizes[5] == sizes[4]


def test_one_of_each_group_of_copies_stays(spark):
    """Made-up texts: exact copies, copies with a changed word in every line, and
    texts that were empty from the start."""
    def text(k: int, changed: str = "") -> str:
        return "\n".join(" ".join(f"w{k}x{line}x{word}" for word in range(40)) + changed for line in range(4))
    rows = [(k, text(k % 5)) for k in range(20)] + [(20 + k, text(k, f" more{k}")) for k in range(5)] + [(30, None), (31, ""), (32, " \n ")]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.cut_repeated_lines(spark, docs, "")
    assert sorted(r.doc_id for r in cut.collect()) == [*range(5), *range(20, 25), 30, 31, 32]
    kept = corpus_pipeline.keep_one_of_each_group(spark, corpus_pipeline.stored(cut, "cut"), "")
    assert sorted(r.doc_id for r in kept.collect()) == [*range(5), 30, 31, 32]
