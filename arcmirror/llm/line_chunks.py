"""Removing runs of lines that many documents repeat.

A run of lines that two places share consists of chunks of two lines in a row,
each of which both places have.  So every such chunk of the corpus is looked up,
whatever lines are next to it, and the lines of those that occurred before go.
Chunks are equal when their SHA-256 hashes are.  The first occurrence of every
line stays.  All steps are Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arcmirror.llm.storage import stored
from arcmirror.sources.tables import read_table


def written_lines(lines: Column) -> Column:
    """``line`` and its position ``at`` for each line that isn't blank."""
    return F.filter(F.transform(lines, lambda line, k: F.struct(line.alias("line"), k.alias("at"))),
                    lambda x: F.trim(x["line"]) != "")


def chunks_of(written: Column) -> Column:
    """``hash``, ``start`` and ``end`` (both lines' positions) of every two lines
    in a row; blank lines between them don't count."""
    room = F.greatest(F.size(written) - 1, F.lit(0))
    return F.zip_with(F.slice(written, 1, room), F.slice(written, 2, room), lambda a, b: F.struct(
        F.unhex(F.sha2(F.concat(a["line"], F.lit("\n"), b["line"]), 256)).alias("hash"),
        a["at"].alias("start"), b["at"].alias("end")))


def mark_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``doc`` (the row as given), ``lines`` and ``gone`` (positions of the lines
    in repeated chunks) of each row.

    The first occurrence, by ``doc_id`` and position, is not marked.  Rows equal
    in ``doc_id`` and ``text`` count as one document.  A null text has null
    ``lines``; an empty one has one empty line.
    """
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("doc"),
                            F.xxhash64(documents["doc_id"], documents["text"]).alias("row"))
    lines = F.split("doc.text", "\n", -1)
    places = (rows.select("row", "doc.doc_id", written_lines(lines).alias("written"))
              .select("row", "doc_id", F.explode(chunks_of(F.col("written"))).alias("c"))
              .select("c.hash", F.struct("doc_id", "row", "c.start", "c.end").alias("place")))
    places = stored(places, "line-chunks")
    repeated = stored(places.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                      .where("first <> last").select("hash", "first"), "repeated-chunks")
    marked = (places.join(repeated, "hash").where("place <> first")
              .groupBy("place.row").agg(F.collect_set(F.struct("place.start", "place.end")).alias("chunks")))
    gone = F.array_distinct(F.flatten(F.transform("chunks", lambda c: F.sequence(c["start"], c["end"]))))
    return (rows.join(marked, "row", "left").select("doc", lines.alias("lines"), "chunks")
            .select("doc", "lines", F.coalesce(gone, F.array().cast("array<int>")).alias("gone")))


def kept_text() -> Column:
    """The text without its marked lines: the stretches between them, joined."""
    def stretches(x: Column) -> Column:
        return F.zip_with(F.concat(F.array(F.lit(-1)), x["gone"]), F.concat(x["gone"], F.array(F.size(x["lines"]))),
                          lambda a, b: F.slice(x["lines"], a + 2, b - a - 1))

    # As a lambda's argument, the lines are split once and not for each stretch.
    row = F.array(F.struct(F.col("lines").alias("lines"), F.array_sort("gone").alias("gone")))
    return F.when(F.size("gone") == 0, F.col("doc.text")).otherwise(
        F.array_join(F.flatten(F.transform(row, lambda x: F.flatten(stretches(x)))), "\n"))


def remove_repeated_chunks(documents: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """The rows with repeated chunks of lines cut from ``text``.

    ``drop_emptied`` leaves out rows that lost lines and have no written one left:
    other documents hold all of their text.  Rows that were empty before stay."""
    marked = mark_repeated_chunks(documents).withColumn("kept", kept_text())
    if drop_emptied:
        marked = marked.where((F.size("gone") == 0) | F.col("kept").rlike(r"\S"))
    return marked.select(F.col("doc").withField("text", F.col("kept")).alias("doc")).select("doc.*")


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, of removed ones, and what is left."""
    return mark_repeated_chunks(read_table(spark, tables_dir, "documents")).select(
        "doc.doc_id", F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"), F.size("gone").alias("n_removed"),
        kept_text().alias("text"))
