"""The two-level file manifest: root index page -> directory pages -> files.

A root's directories come from its root page; each directory's files come
from the page at ``base_url || directory || '/'`` (plain concatenation).
Files linked from the root page and directories linked from directory pages
are ignored.  Discovery order is (root_id, dir_pos, file_pos).

The page tables passed in hold one row per URL with its array of hrefs, so
both joins are on URL keys without a hot value; the busy root's many
directories spread over the directory-URL join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .links import ANCHORS_SQL, DEFAULT_SUFFIX, directory_hrefs, directory_name, file_hrefs
from .snapshots import latest_good_pages
from .roots import valid_roots

MANIFEST_COLUMNS = ["root_id", "dir_pos", "directory", "file_pos", "file_url"]


def crawlable_roots(roots: DataFrame) -> DataFrame:
    """Roots that can be crawled: base_url and file_filter are present."""
    return roots.where(F.col("base_url").isNotNull() & F.col("file_filter").isNotNull())


def root_directory_rows(roots: DataFrame, pages: DataFrame) -> DataFrame:
    """Each root's directories from its root page.

    ``pages`` has one row per URL: (url, hrefs, ...).  Returns the root's
    columns plus dir_pos, directory, dir_url.
    """
    root_pages = roots.join(pages.select(F.col("url").alias("base_url"), "hrefs"), "base_url")
    cols = [c for c in roots.columns]
    return root_pages.select(*cols, F.posexplode(directory_hrefs(F.col("hrefs"))).alias("dir_pos", "dir_href")) \
        .withColumn("directory", directory_name(F.col("dir_href"))) \
        .withColumn("dir_url", F.concat("base_url", "directory", F.lit("/"))) \
        .drop("dir_href")


def manifest_with_settings(roots: DataFrame, pages: DataFrame, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Manifest rows with every root column carried along (settings, base_url).

    ``pages``: one row per URL with its hrefs (pages that did not answer 200
    must already be left out).
    """
    dirs = root_directory_rows(roots, pages)
    dir_pages = pages.select(F.col("url").alias("dir_url"), F.col("hrefs").alias("dir_hrefs"))
    files = dirs.join(dir_pages, "dir_url")
    kept = file_hrefs(F.col("dir_hrefs"), F.col("file_filter"), F.lit(suffix))
    keep = [c for c in dirs.columns]
    return files.select(*keep, F.posexplode(kept).alias("file_pos", "href")) \
        .withColumn("file_url", F.concat("dir_url", "href")) \
        .drop("href")


def manifest_from_snapshots(roots: DataFrame, pages: DataFrame) -> DataFrame:
    """The manifest built from stored fetches: a URL's page is its latest
    successful fetch.  Roots need base_url and file_filter."""
    return manifest_with_settings(crawlable_roots(roots), latest_good_pages(pages)).select(*MANIFEST_COLUMNS)


def root_directories(roots: DataFrame, pages: DataFrame) -> DataFrame:
    """For every valid root with a stored root page, the directories it offers
    and whether each directory's own listing is stored.

    Columns: root_id, dir_pos, directory, dir_url, listed, fetched_at.
    """
    return root_directories_from(roots, latest_good_pages(pages))


def root_directories_from(roots: DataFrame, good: DataFrame) -> DataFrame:
    """``root_directories`` from an already chosen page table (url, fetched_at, hrefs)."""
    dirs = root_directory_rows(valid_roots(roots).select("root_id", "base_url"), good)
    listed = good.select(F.col("url").alias("dir_url"), "fetched_at")
    return dirs.join(listed, "dir_url", "left").select(
        "root_id", "dir_pos", "directory", "dir_url",
        F.col("fetched_at").isNotNull().alias("listed"), "fetched_at")


# --- Reference SQL (DuckDB) -------------------------------------------------

GOOD_PAGES_CTE = """
good AS (
    SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at
    FROM index_pages WHERE http_status = 200 AND html IS NOT NULL GROUP BY url
)"""

CRAWLABLE_ROOTS = "base_url IS NOT NULL AND file_filter IS NOT NULL"
VALID_ROOTS = ("base_url IS NOT NULL AND num_workers IS NOT NULL AND download_dir IS NOT NULL "
               "AND file_filter IS NOT NULL AND timeout_s IS NOT NULL AND retries IS NOT NULL "
               "AND num_workers >= 1")


# The page a live crawl sees: the latest fetch of the URL, when it answered 200.
LATEST_ANSWER_CTE = """
good AS (
    SELECT url, page_id, fetched_at FROM (
        SELECT url, page_id, fetched_at, http_status,
               row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS recency
        FROM index_pages)
    WHERE recency = 1 AND http_status = 200
)"""


def manifest_cte(roots_where: str, pages_cte: str = GOOD_PAGES_CTE) -> str:
    """CTE chain ending in ``manifest`` (all root columns plus dir_pos,
    directory, dir_url, file_pos, file_url) for the roots matching
    ``roots_where``, built from the page ``pages_cte`` picks for each URL
    (by default its latest successful fetch)."""
    return f"""{ANCHORS_SQL},
{pages_cte},
roots AS (SELECT * FROM archive_roots WHERE {roots_where}),
dir_links AS (
    SELECT r.*, l.pos AS dpos, trim(l.href, '/') AS directory
    FROM roots r JOIN good g ON g.url = r.base_url JOIN links l ON l.page_id = g.page_id
    WHERE ends_with(l.href, '/') AND l.href <> '../'
),
dirs AS (
    SELECT *, row_number() OVER (PARTITION BY root_id ORDER BY dpos) - 1 AS dir_pos,
           base_url || directory || '/' AS dir_url
    FROM dir_links
),
file_links AS (
    SELECT d.*, l.pos AS fpos, d.dir_url || l.href AS file_url
    FROM dirs d JOIN good g ON g.url = d.dir_url JOIN links l ON l.page_id = g.page_id
    WHERE ends_with(l.href, '.parquet') AND contains(l.href, d.file_filter)
),
manifest AS (
    SELECT *, row_number() OVER (PARTITION BY root_id, dir_pos ORDER BY fpos) - 1 AS file_pos
    FROM file_links
)"""


MANIFEST_FROM_SNAPSHOTS_SQL = f"""
WITH {manifest_cte(CRAWLABLE_ROOTS)}
SELECT root_id, CAST(dir_pos AS INTEGER) AS dir_pos, directory, CAST(file_pos AS INTEGER) AS file_pos, file_url
FROM manifest
"""

ROOT_DIRECTORIES_SQL = f"""
WITH {manifest_cte(VALID_ROOTS)}
SELECT d.root_id, CAST(d.dir_pos AS INTEGER) AS dir_pos, d.directory, d.dir_url,
       g.page_id IS NOT NULL AS listed, g.fetched_at
FROM dirs d LEFT JOIN good g ON g.url = d.dir_url
"""

CRAWL_MANIFEST_SQL = f"""
WITH {manifest_cte(CRAWLABLE_ROOTS, LATEST_ANSWER_CTE)}
SELECT root_id, CAST(dir_pos AS INTEGER) AS dir_pos, directory, CAST(file_pos AS INTEGER) AS file_pos, file_url
FROM manifest
"""

FETCH_PAGES_SQL = """
WITH latest AS (
    SELECT url, http_status, html, fetch_error,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS recency
    FROM index_pages
)
SELECT url, http_status,
       CASE WHEN http_status IS NOT NULL THEN html END AS html,
       CASE WHEN http_status IS NULL THEN coalesce(fetch_error, 'no_response: no answer') END AS error,
       CAST(CASE WHEN http_status IS NULL THEN 3 ELSE 1 END AS INTEGER) AS attempts
FROM latest WHERE recency = 1
"""

FAILED_LISTINGS_SQL = f"""
WITH {manifest_cte(CRAWLABLE_ROOTS, LATEST_ANSWER_CTE)},
latest AS (
    SELECT url, http_status, fetch_error FROM (
        SELECT url, http_status, fetch_error,
               row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS recency
        FROM index_pages)
    WHERE recency = 1
),
asked AS (
    SELECT DISTINCT root_id, 'root' AS level, base_url AS url FROM roots
    UNION ALL
    SELECT DISTINCT root_id, 'directory' AS level, dir_url AS url FROM dirs
)
SELECT a.root_id, a.level, a.url,
       CASE WHEN l.url IS NULL THEN 404 ELSE l.http_status END AS http_status,
       CASE WHEN l.url IS NOT NULL AND l.http_status IS NULL
            THEN coalesce(l.fetch_error, 'no_response: no answer') END AS error,
       CAST(CASE WHEN l.url IS NOT NULL AND l.http_status IS NULL THEN 3 ELSE 1 END AS INTEGER) AS attempts
FROM asked a LEFT JOIN latest l ON l.url = a.url
WHERE l.url IS NULL OR l.http_status IS NULL OR l.http_status <> 200
"""
