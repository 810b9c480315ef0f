"""Reading the stored mirror tables.

Each table is one Parquet dataset named after the table inside a folder.
Index page fetches can be delivered twice as whole rows (same ``page_id``);
``distinct_pages`` removes the copies.  Storage listings and log lines can
repeat too: the inventory aggregations are unaffected by repeats, and the
log parser removes copies on its own partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("archive_roots", "index_pages", "served_files", "mirror_listing", "mirror_log")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Index page fetches with whole-row copies removed."""
    return pages.dropDuplicates(["page_id"])
