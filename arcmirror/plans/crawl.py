"""Crawling archive roots two levels deep over the network (or a replay).

Root pages are fetched first; their directory links give the directory
URLs, which are fetched in a second stage.  Both stages run on executors
(see ``operators.fetch``) and store their pages, so the manifest is built
from stored tables and no page is requested twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.html import page_hrefs
from ..operators.fetch import fetch_pages
from ..operators.manifest import MANIFEST_COLUMNS, crawlable_roots, manifest_with_settings, root_directory_rows


def answered_pages(fetched: DataFrame) -> DataFrame:
    """Fetched pages that answered 200, as (url, hrefs)."""
    return fetched.where(F.col("http_status") == 200).select("url", page_hrefs(F.col("html")).alias("hrefs"))


def crawl(roots: DataFrame, opener, state_dir: str, *, num_workers: int | None = None, timeout: float = 10.0,
          retries: int = 3) -> DataFrame:
    """Crawl ``roots`` (those with base_url and file_filter).

    Each host gets at most as many requests at a time as the smallest
    ``num_workers`` of its roots; a number given here bounds the whole crawl.

    Returns the manifest with every root column carried along.  Stores the
    fetched listing pages under ``state_dir/pages`` (root and directory
    stages) and the listings that failed or got no answer under
    ``state_dir/failed_listings``.
    """
    spark = roots.sparkSession
    usable = crawlable_roots(roots)
    root_pages = fetch_pages(usable.withColumn("url", F.col("base_url")), opener,
                             f"{state_dir}/pages/stage=root", num_workers=num_workers,
                             timeout=timeout, retries=retries)
    dirs = root_directory_rows(usable, answered_pages(root_pages))
    fetch_pages(dirs.withColumn("url", F.col("dir_url")), opener, f"{state_dir}/pages/stage=directory",
                num_workers=num_workers, timeout=timeout, retries=retries)
    pages = spark.read.parquet(f"{state_dir}/pages")
    pages.where(F.col("http_status").isNull() | (F.col("http_status") != 200)) \
        .write.mode("overwrite").parquet(f"{state_dir}/failed_listings")
    return manifest_with_settings(usable, answered_pages(pages).dropDuplicates(["url"]))


def crawl_manifest(roots: DataFrame, opener, state_dir: str, **kw) -> DataFrame:
    """The crawl's manifest rows in discovery-order columns."""
    return crawl(roots, opener, state_dir, **kw).select(*MANIFEST_COLUMNS)


def failed_listings(roots: DataFrame, fetched: DataFrame) -> DataFrame:
    """Listing pages a crawl could not read, per root that needed them.

    ``fetched`` is a crawl's stored pages (url, http_status, html, error,
    attempts).  A root page counts for its root; a directory page counts for
    each root whose (answered) root page lists that directory.  One row per
    (root_id, url) whose fetch got no answer or a status other than 200.
    Columns: root_id, level ('root' or 'directory'), url, http_status,
    error, attempts.
    """
    usable = crawlable_roots(roots)
    pages = fetched.dropDuplicates(["url"])
    bad = pages.where(F.col("http_status").isNull() | (F.col("http_status") != 200)) \
        .select("url", "http_status", "error", "attempts")
    root_level = usable.select("root_id", F.col("base_url").alias("url")).join(bad, "url") \
        .withColumn("level", F.lit("root"))
    dirs = root_directory_rows(usable.select("root_id", "base_url"), answered_pages(pages))
    dir_level = dirs.select("root_id", F.col("dir_url").alias("url")).distinct().join(bad, "url") \
        .withColumn("level", F.lit("directory"))
    return root_level.unionByName(dir_level).select("root_id", "level", "url", "http_status", "error", "attempts")
