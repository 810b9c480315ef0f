"""What the crawl store holds: the latest fetch of each index URL, failed
fetches, and entries that change between consecutive successful fetches.

The big root's page is polled far more often than any other URL, so
"latest fetch per URL" is always computed in a grouped aggregation over
narrow rows: Spark combines each map partition's rows per URL before the
shuffle, and the hot URL reaches the reducer as one row per map task
instead of all of its polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.html import page_hrefs
from ..sources.tables import distinct_pages
from .common import BROADCAST_ROW_LIMIT, bounded_broadcast
from .links import ANCHORS_SQL


def is_ok_fetch(status: Column, html: Column) -> Column:
    """A usable listing: HTTP 200 with a body (an empty body still counts).

    Null (no status) where used as a filter, so the predicate reaches the
    Parquet scan; wrap it in ``coalesce(.., false)`` where it is output.
    """
    return (status == 200) & html.isNotNull()


def _newest(pages: DataFrame) -> DataFrame:
    """The page_id of each URL's greatest (fetched_at, page_id) row."""
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("latest"))
    return latest.select("latest.page_id")


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest stored fetch of every URL, whatever its outcome.

    Columns: url, page_id, fetched_at, http_status, html, fetch_error.  This
    is what a host replaying the crawl store answers for the URL.
    """
    latest = pages.join(bounded_broadcast(_newest(pages)), "page_id", "left_semi")
    return latest.select("url", "page_id", "fetched_at", "http_status", "html", "fetch_error").dropDuplicates(["page_id"])


def latest_good_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of every URL, with its hrefs.

    Columns: url, page_id, fetched_at, hrefs.  Failed fetches, older or
    newer, are ignored; URLs without a successful fetch are absent.

    The latest fetches are chosen on narrow rows.  Their ids are then broadcast, so
    that only these pages are parsed, where they lie; if there are too many URLs for
    that, all pages are parsed first.  Either way no page body is sorted or moved.
    """
    ok = pages.where(is_ok_fetch(F.col("http_status"), F.col("html")))
    newest = _newest(ok)
    parsed = ["url", "page_id", "fetched_at", page_hrefs(F.col("html")).alias("hrefs")]
    if newest.count() <= BROADCAST_ROW_LIMIT:
        latest = ok.join(F.broadcast(newest), "page_id", "left_semi").select(*parsed)
    else:
        latest = ok.select(*parsed).join(newest, "page_id", "left_semi")
    return latest.select("url", "page_id", "fetched_at", "hrefs").dropDuplicates(["page_id"])


def latest_page_snapshots(pages: DataFrame) -> DataFrame:
    """For each URL: its latest fetch, whether that fetch is usable, how many
    distinct fetches are stored and when the last usable one happened.

    Columns: url, page_id, fetched_at, http_status, ok, fetches, last_ok_at.
    """
    ok = F.coalesce(is_ok_fetch(F.col("http_status"), F.col("html")), F.lit(False))
    narrow = pages.select("url", "page_id", "fetched_at", "http_status", ok.alias("ok"))
    order = F.struct("fetched_at", "page_id")
    return narrow.groupBy("url").agg(
        F.max_by(F.struct("page_id", "fetched_at", "http_status", "ok"), order).alias("l"),
        F.count_distinct("page_id").alias("fetches"),
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_ok_at"),
    ).select("url", "l.page_id", "l.fetched_at", "l.http_status", "l.ok", "fetches", "last_ok_at")


def page_fetch_errors(pages: DataFrame) -> DataFrame:
    """Failed index fetches, one row per page_id, classified by ``kind``:
    'no_response' (no status), 'http_error' (status outside 200-299) or
    'empty' (status 200 with a null or empty body).

    Columns: page_id, url, fetched_at, http_status, fetch_error, kind.
    """
    status, html = F.col("http_status"), F.col("html")
    kind = (F.when(status.isNull(), "no_response")
            .when((status < 200) | (status > 299), "http_error")
            .when((status == 200) & (html.isNull() | (html == "")), "empty"))
    failed = pages.select("page_id", "url", "fetched_at", "http_status", "fetch_error", kind.alias("kind")) \
        .where(F.col("kind").isNotNull())
    return failed.dropDuplicates(["page_id"])


def listing_changes(pages: DataFrame) -> DataFrame:
    """Entries added to or removed from each URL's listing between its
    consecutive successful fetches (ordered by fetched_at, then page_id).

    A fetch's entries are its distinct non-null hrefs.  Columns: url, page_id,
    fetched_at (both of the later fetch), href, change ('added'/'removed').

    Each fetch's predecessor is found on narrow (url, fetched_at, page_id)
    rows without a window over a whole URL (the busiest root page is polled
    constantly): a window over (url, day) finds predecessors within the
    day, and the last fetch of each URL's earlier days -- a running maximum
    over one row per (url, day) -- covers each day's first fetch.  The entry
    arrays are attached with equi-joins on page_id, which has no hot key.
    Both joins read one shuffle of entries, so each page is parsed once.
    """
    ok = pages.where(is_ok_fetch(F.col("http_status"), F.col("html")))
    entries = distinct_pages(ok.select(
        "page_id",
        F.array_distinct(F.filter(page_hrefs(F.col("html")), lambda h: h.isNotNull())).alias("entries")))
    fetches = distinct_pages(ok.select("url", "page_id", "fetched_at")) \
        .withColumn("day", F.date_trunc("day", "fetched_at"))
    within_day = Window.partitionBy("url", "day").orderBy("fetched_at", "page_id")
    local = fetches.withColumn("local_prev", F.lag("page_id").over(within_day))
    days = fetches.groupBy("url", "day").agg(F.max(F.struct("fetched_at", "page_id")).alias("last"))
    earlier = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("url", "day", F.max("last").over(earlier)["page_id"].alias("carried_prev"))
    steps = local.join(carried, ["url", "day"]) \
        .select("url", "page_id", "fetched_at",
                F.coalesce("local_prev", "carried_prev").alias("prev_page_id")) \
        .where(F.col("prev_page_id").isNotNull())
    cur = entries.withColumnRenamed("entries", "cur")
    prev = entries.withColumnRenamed("page_id", "prev_page_id").withColumnRenamed("entries", "prev")
    pairs = steps.join(cur, "page_id").join(prev, "prev_page_id")

    def changes(new: str, old: str, change: str) -> Column:
        return F.transform(F.array_except(new, old), lambda h: F.struct(h.alias("href"), F.lit(change).alias("change")))

    added, removed = changes("cur", "prev", "added"), changes("prev", "cur", "removed")
    return pairs.select("url", "page_id", "fetched_at", F.inline(F.concat(added, removed)))


# --- Reference SQL (DuckDB) -------------------------------------------------

LATEST_PAGE_SNAPSHOTS_SQL = """
WITH f AS (
    SELECT url, page_id, fetched_at, http_status,
           coalesce(http_status = 200 AND html IS NOT NULL, false) AS ok,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS recency
    FROM index_pages
)
SELECT url,
       max(page_id) FILTER (WHERE recency = 1) AS page_id,
       max(fetched_at) AS fetched_at,
       max(http_status) FILTER (WHERE recency = 1) AS http_status,
       bool_or(ok) FILTER (WHERE recency = 1) AS ok,
       count(DISTINCT page_id) AS fetches,
       max(fetched_at) FILTER (WHERE ok) AS last_ok_at
FROM f GROUP BY url
"""

PAGE_FETCH_ERRORS_SQL = """
SELECT DISTINCT page_id, url, fetched_at, http_status, fetch_error,
       CASE WHEN http_status IS NULL THEN 'no_response'
            WHEN http_status < 200 OR http_status > 299 THEN 'http_error'
            ELSE 'empty' END AS kind
FROM index_pages
WHERE http_status IS NULL OR http_status < 200 OR http_status > 299
   OR (http_status = 200 AND (html IS NULL OR html = ''))
"""

LISTING_CHANGES_SQL = f"""
WITH {ANCHORS_SQL},
fetches AS (
    SELECT DISTINCT page_id, url, fetched_at FROM index_pages WHERE http_status = 200 AND html IS NOT NULL
),
entries AS (
    SELECT DISTINCT page_id, href FROM links
    WHERE href IS NOT NULL AND page_id IN (SELECT page_id FROM fetches)
),
steps AS (
    SELECT page_id, url, fetched_at,
           lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS prev_id
    FROM fetches
)
SELECT s.url, s.page_id, s.fetched_at, e.href, 'added' AS change
FROM steps s JOIN entries e ON e.page_id = s.page_id
WHERE s.prev_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM entries p WHERE p.page_id = s.prev_id AND p.href = e.href)
UNION ALL
SELECT s.url, s.page_id, s.fetched_at, p.href, 'removed' AS change
FROM steps s JOIN entries p ON p.page_id = s.prev_id
WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.page_id = s.page_id AND e.href = p.href)
"""
