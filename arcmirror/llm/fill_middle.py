"""Rewriting documents for fill-in-the-middle training.

A text is cut at two line boundaries into prefix, middle and suffix, and the
middle moves to the end, so that a model learns to fill gaps.  Both cuts are
ranks among the text's lines.  An indexable skip list over the lines finds them:
each node of an express lane stores how many lines, characters and bytes it
spans, and a search descends by adding up the widths that it passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.arrays import slices, text_buffer
from arcmirror.sources.tables import read_table

#: What stands before prefix, suffix and middle in the output.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass
class SkipList:
    """Lanes of nodes; a node of lane ``k`` spans up to ``2**k`` lines.  Each row
    of a lane holds a node's width in lines, characters and bytes."""

    lanes: list[np.ndarray]

    @classmethod
    def over(cls, lines: np.ndarray) -> SkipList:
        """A skip list whose lowest lane has one row of widths for each line."""
        lanes = [lines]
        while len(lanes[-1]) > 1:
            lanes.append(np.add.reduceat(lanes[-1], np.arange(0, len(lanes[-1]), 2)))
        return cls(lanes)

    def reach(self, ranks: np.ndarray) -> np.ndarray:
        """Lines, characters and bytes that lie before the line of each rank."""
        passed = np.zeros((len(ranks), 3), np.int64)
        if not len(self.lanes[0]):
            return passed
        for level, lane in reversed(list(enumerate(self.lanes))):
            node = np.minimum(passed[:, 0] >> level, len(lane) - 1)
            ahead = passed + lane[node]
            passed = np.where(ahead[:, :1] <= ranks[:, None], ahead, passed)
        return passed


def line_widths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Widths of all lines (line break included), and each text's first line."""
    start = np.zeros(len(data) + 1, bool)
    start[1:] = data == 10
    start[offsets] = True
    start[-1] = False
    starts = np.flatnonzero(start)
    if not len(starts):
        return np.zeros((0, 3), np.int64), np.zeros(len(offsets), np.int64)
    characters = np.add.reduceat((data & 0xC0) != 0x80, starts, dtype=np.int64)
    widths = np.stack([np.ones(len(starts), np.int64), characters, np.diff(starts, append=len(data))], axis=1)
    return widths, np.searchsorted(starts, offsets)


def rearranged(batches) -> Iterator[pa.RecordBatch]:
    """Cuts each text after ``h1`` and ``h2`` modulo its number of lines plus one."""
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for batch in slices(batches):
        data, offsets = text_buffer(batch.column("text"))
        widths, first = line_widths(data, offsets)
        begin, n = first[:-1], np.diff(first)
        cuts = np.sort([np.asarray(batch.column(name)) % (n + 1) for name in ("h1", "h2")], axis=0)
        lines = SkipList.over(widths)
        start, low, high = (lines.reach(begin + cut) for cut in (np.zeros_like(n), *cuts))
        raw, form = data.tobytes(), batch.column("form").to_pylist()
        out = []
        for k, kind in enumerate(form):
            a, b, c, d = start[k, 2], low[k, 2], high[k, 2], offsets[k + 1]
            head, body, tail = raw[a:b], raw[b:c], raw[c:d]
            out.append(p + head + s + tail + m + body if kind == "psm" else
                       s + tail + p + head + m + body if kind == "spm" else raw[a:d])
        plain = np.array([kind == "plain" for kind in form], bool)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n": n, "form": batch.column("form"),
            "prefix_chars": pa.array((low - start)[:, 1], mask=plain), "middle_chars": pa.array((high - low)[:, 1], mask=plain),
            "output": pa.array(out, pa.binary()).cast(pa.string())})


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output`` of each row.

    ``percent`` of the texts are rearranged, ``suffix_first`` per cent of them
    with the suffix before the prefix (form 'spm', otherwise 'psm').  Texts that
    are empty, null or hold one of the three marks stay as they are (form
    'plain', null widths).  All choices follow from ``seed`` and ``doc_id``, so
    repeated rows give equal results; other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4))
    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (h3 % 100 >= percent)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text.alias("text"), form.alias("form"), h1.alias("h1"), h2.alias("h2")).mapInArrow(
        rearranged, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every stored document was cut, with digests of the output and of the
    text rebuilt from it."""
    return fill_in_middle(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
