"""Hashes of byte spans."""

from __future__ import annotations

import tracemalloc

import numpy as np

from arcmirror.llm.arrays import span_hashes


def test_equal_spans_have_equal_hashes_anywhere():
    data = np.tile(np.arange(1, 251, dtype=np.uint8), 100)
    starts = np.arange(0, 24_000, 250)
    assert len(set(span_hashes(data, starts, starts + 40))) == 1
    assert len(set(span_hashes(data, np.arange(200), np.arange(200) + 40))) == 200
    assert len(set(span_hashes(data, np.zeros(90, int), np.arange(1, 91)))) == 90


def test_memory_for_hashes_is_a_small_multiple_of_the_text():
    size = 1_000_000
    data, starts = np.full(size, 97, np.uint8), np.arange(0, size, 10)
    tracemalloc.start()
    span_hashes(data, starts, starts + 9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * size
