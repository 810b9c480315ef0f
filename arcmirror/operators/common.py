"""Joins with a checked size bound, and the lanes that bound requests per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def host_of(url: Column) -> Column:
    """The lower-case host (and port) of a URL, '' without one."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


def with_lanes(requests: DataFrame, url_col: str) -> DataFrame:
    """Add ``host`` and ``lane``: each host has as many lanes as the smallest
    ``num_workers`` of its rows (one at least), and a URL stays in one lane."""
    hosted = requests.withColumn("host", host_of(F.col(url_col)))
    workers = bounded_broadcast(hosted.groupBy("host").agg(
        F.greatest(F.min("num_workers"), F.lit(1)).alias("host_workers")))
    return hosted.join(workers, "host").withColumn("lane", F.pmod(F.xxhash64(url_col), F.col("host_workers")))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Used for the roots table, which one hot key (the busiest root) can make
    the skewed side of a shuffle join.  The row count is taken first, so the
    broadcast size is proven; larger inputs stay shuffle joins, where
    adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
