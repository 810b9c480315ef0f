"""Links of stored index pages: every anchor, subdirectory links and file links.

All three operators work on the page's array of hrefs (see
``functions.html.page_hrefs``).  Positions come from ``posexplode`` over the
filtered array, so a page's links are numbered inside the row that holds the
page, without a window or a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.html import ANCHOR_TAG, page_hrefs
from ..sources.tables import distinct_pages

# The mirror's shipped defaults: the keyword a file link must contain, and
# the suffix that marks a data file.
DEFAULT_FILE_FILTER = "compounds"
DEFAULT_SUFFIX = ".parquet"


def is_directory_href(href: Column) -> Column:
    """A link that names a subdirectory: ends with '/' and is not exactly '../'."""
    return href.endswith("/") & (href != "../")


def directory_name(href: Column) -> Column:
    """The directory an href names: every leading and trailing '/' removed."""
    return F.btrim(href, F.lit("/"))


def is_file_href(href: Column, file_filter: Column, suffix: Column) -> Column:
    """A file link: the whole href ends with the suffix and contains the keyword.

    Both tests are case-sensitive literal string tests; an empty keyword
    matches every href.
    """
    return href.endswith(suffix) & href.contains(file_filter)


def directory_hrefs(hrefs: Column) -> Column:
    return F.filter(hrefs, is_directory_href)


def file_hrefs(hrefs: Column, file_filter: Column, suffix: Column) -> Column:
    return F.filter(hrefs, lambda h: is_file_href(h, file_filter, suffix))


def with_hrefs(pages: DataFrame) -> DataFrame:
    """Distinct page fetches with their array of hrefs.

    Links are read before copies are dropped, so page bodies are not shuffled."""
    return distinct_pages(pages.select(
        "page_id", "url", "http_status", page_hrefs(F.col("html")).alias("hrefs")))


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor of every stored page, in document order.

    Columns: page_id, url, pos (0-based anchor index), href (null when the
    anchor has no usable href).  The HTTP status is ignored.
    """
    return with_hrefs(pages).select(
        "page_id", "url", F.posexplode("hrefs").alias("pos", "href"))


def list_directories(pages: DataFrame) -> DataFrame:
    """Subdirectory links of pages fetched with status 200.

    Columns: page_id, url, dir_pos (rank among the page's kept links),
    directory (the href without leading and trailing '/').
    """
    ok = with_hrefs(pages.where(F.col("http_status") == 200))
    return ok.select("page_id", "url", F.posexplode(directory_hrefs(F.col("hrefs"))).alias("dir_pos", "href")) \
        .select("page_id", "url", "dir_pos", directory_name(F.col("href")).alias("directory"))


def list_files(pages: DataFrame, file_filter: str = DEFAULT_FILE_FILTER,
               suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """File links of pages fetched with status 200 that match the keyword.

    Columns: page_id, url, file_pos (rank among the page's kept links), href,
    file_url (the page URL followed directly by the href, unresolved).
    """
    ok = with_hrefs(pages.where(F.col("http_status") == 200))
    kept = file_hrefs(F.col("hrefs"), F.lit(file_filter), F.lit(suffix))
    return ok.select("page_id", "url", F.posexplode(kept).alias("file_pos", "href")) \
        .select("page_id", "url", "file_pos", "href", F.concat("url", "href").alias("file_url"))


# --- Reference SQL (DuckDB) -------------------------------------------------
# The same rules written for DuckDB's RE2 engine, which has no look-around:
# the character before an attribute name is matched and left out of group 1,
# and a bare value may not start with a quote.

def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_NON_MARKUP_RE2 = (r"(?is)<!--.*?(?:-->|\z)|<script[\s/>].*?(?:</script\s*>|\z)"
                   r"|<style[\s/>].*?(?:</style\s*>|\z)")
# Start tags for RE2: a quote opens a quoted region anywhere inside the tag.
# This reads every stored page as the tolerant pattern does; they differ only
# on a quote inside a bare attribute value.
_START_TAG_RE2 = r"""<[a-zA-Z][^\s/>\x00]*(?:[^>"']*(?:"[^"]*"|'[^']*'))*[^>"']*>"""
_ATTRIBUTE_RE2 = r"""(?s)[\s'"/]([^\s/>][^\s/=>]*(?:\s*=+\s*(?:'[^']*'|"[^"]*"|[^'"\s>][^>\s]*)?)?)"""

ANCHORS_SQL = f"""
pages_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS copy_no FROM index_pages)
    WHERE copy_no = 1
),
tags AS (
    SELECT page_id, url, http_status,
           list_filter(regexp_extract_all(regexp_replace(html, {_lit(_NON_MARKUP_RE2)}, ' ', 'g'),
                                          {_lit(_START_TAG_RE2)}, 0),
                       lambda t: regexp_matches(t, {_lit(ANCHOR_TAG)})) AS anchors
    FROM pages_once WHERE html IS NOT NULL AND html <> ''
),
anchor_rows AS (
    SELECT page_id, url, http_status, unnest(anchors) AS tag,
           generate_subscripts(anchors, 1) - 1 AS pos
    FROM tags
),
last_href AS (
    SELECT *, list_filter(regexp_extract_all(tag, {_lit(_ATTRIBUTE_RE2)}, 1),
                          lambda a: lower(regexp_extract(a, '^([^\\s/>][^\\s/=>]*)', 1)) = 'href')[-1] AS attr
    FROM anchor_rows
),
raw_value AS (
    SELECT *, CASE WHEN regexp_matches(attr, '^[^\\s/>][^\\s/=>]*\\s*=')
                   THEN regexp_extract(attr, '(?s)^[^\\s/>][^\\s/=>]*\\s*=+\\s*(.*)$', 1) END AS raw
    FROM last_href
),
unquoted AS (
    SELECT *, CASE WHEN length(raw) >= 2 AND ((starts_with(raw, '"') AND ends_with(raw, '"'))
                                         OR (starts_with(raw, '''') AND ends_with(raw, '''')))
                   THEN substr(raw, 2, length(raw) - 2) ELSE raw END AS value
    FROM raw_value
),
links AS (
    SELECT page_id, url, http_status, pos,
           CASE WHEN value LIKE '%&%' THEN array_to_string(list_transform(
                    regexp_extract_all(value, '&#[0-9]{{1,8}};?|&#[xX][0-9a-fA-F]{{1,7}};?|&(?:amp|lt|gt|quot|apos|nbsp);|&(?:amp|lt|gt|quot|nbsp)[^a-zA-Z0-9]|&(?:amp|lt|gt|quot|nbsp)$|[^&]+|&', 0),
                    lambda p: CASE
                        WHEN regexp_matches(p, '^&#[0-9]+;?$') THEN chr(CAST(regexp_extract(p, '[0-9]+', 0) AS INTEGER))
                        WHEN regexp_matches(p, '^&#[xX][0-9a-fA-F]+;?$')
                            THEN chr(CAST(('0x' || regexp_extract(p, '^&#[xX]([0-9a-fA-F]+)', 1)) AS INTEGER))
                        WHEN regexp_matches(p, '^&amp;?') THEN '&' || regexp_replace(p, '^&amp;?', '')
                        WHEN regexp_matches(p, '^&lt;?') THEN '<' || regexp_replace(p, '^&lt;?', '')
                        WHEN regexp_matches(p, '^&gt;?') THEN '>' || regexp_replace(p, '^&gt;?', '')
                        WHEN regexp_matches(p, '^&quot;?') THEN '"' || regexp_replace(p, '^&quot;?', '')
                        WHEN p = '&apos;' THEN ''''
                        WHEN regexp_matches(p, '^&nbsp;?') THEN chr(160) || regexp_replace(p, '^&nbsp;?', '')
                        ELSE p END), '')
                ELSE value END AS href
    FROM unquoted
)"""

EXTRACT_LINKS_SQL = f"""
WITH {ANCHORS_SQL}
SELECT page_id, url, CAST(pos AS INTEGER) AS pos, href FROM links
"""

LIST_DIRECTORIES_SQL = f"""
WITH {ANCHORS_SQL}
SELECT page_id, url,
       CAST(row_number() OVER (PARTITION BY page_id ORDER BY pos) - 1 AS INTEGER) AS dir_pos,
       trim(href, '/') AS directory
FROM links
WHERE http_status = 200 AND ends_with(href, '/') AND href <> '../'
"""

LIST_FILES_SQL = f"""
WITH {ANCHORS_SQL}
SELECT page_id, url,
       CAST(row_number() OVER (PARTITION BY page_id ORDER BY pos) - 1 AS INTEGER) AS file_pos,
       href, url || href AS file_url
FROM links
WHERE http_status = 200 AND ends_with(href, '{DEFAULT_SUFFIX}') AND contains(href, '{DEFAULT_FILE_FILTER}')
"""
