"""Embedding links against the exact cosine of all pairs."""

from __future__ import annotations

import numpy as np

from arcmirror.llm import vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def test_recall_and_exactness_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL_ROWS", 150)
    monkeypatch.setattr(vector_links, "PART_ROWS", 40)
    rng = np.random.default_rng(4)
    bases = rng.standard_normal((300, 64))
    vectors = np.concatenate([bases, np.repeat(bases[:20], 25, axis=0) + 0.2 * rng.standard_normal((500, 64)), bases[:5]])
    labels = np.concatenate([np.arange(300) % 3, np.repeat(np.arange(20) % 3, 25), np.arange(5) % 3])
    vectors = vectors.astype(np.float32)
    rows = [(k, v.tolist(), int(label), "x") for k, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    odd = [(2000, None, 1, ""), (2001, [], 1, ""), (2002, [0.0] * 64, 1, ""), (2003, [float("nan")] * 64, 1, ""),
           (2004, [1.0, None], 1, ""), (2005, rows[0][1], None, ""), (2006, [1.0, 2.0], 0, ""), (2007, [2.0, 4.0], 0, ""),
           (2008, [float("inf")] * 64, 1, ""), rows[7]]
    got = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert len(got) == len(rows) + len(odd) - 1
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    counts = np.array([got[k].n_links for k in range(len(rows))])
    assert (counts <= linked.sum(1)).all()
    assert counts.sum() >= 0.98 * linked.sum() > 0
    for k in range(len(rows)):
        assert got[k].kept == (got[k].component_id == k)
        assert (got[k].component_id == k) or got[k].n_links or linked[k].any()
    assert [got[k].n_links for k in range(2000, 2009)] == [0, 0, 0, 0, 0, 0, 1, 1, 0]
    assert got[2007].component_id == 2006


def test_empty_table(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
