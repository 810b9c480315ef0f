"""Mirror log analysis: parsing raw lines into typed audit records, and the
reports built on them.

Parsing attaches each continuation line (a traceback line, for instance) to
the closest earlier record of the same file.  One node's long-running log
holds a large share of all lines, so the lookup never partitions by file
alone: lines are grouped into fixed blocks of line numbers, the closest
record is found with a window inside the block, and for continuation lines
whose record sits in an earlier block, a per-block maximum (one row per
block, built with a partial aggregation) supplies it through an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.logs import event_fields, event_of, record_level, record_message, record_time

#: Lines per block in the closest-record lookup; bounds window partitions.
LINE_BLOCK = 4096

RECORD_COLUMNS = ["log_path", "line_no", "ts", "level", "event", "local_path", "file_url",
                  "attempt", "error", "message"]
QUARANTINE_COLUMNS = ["log_path", "line_no", "text", "reason"]


def _classified(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``kind``, the record's ``ts``, ``block`` and
    ``local_owner`` (the closest record at or before the line inside its block).

    One shuffle by (log_path, block) serves the de-duplication (copies share
    log_path and line_no, hence the block), the in-block window and the
    per-block aggregate built on this table.  Each line is read once, before that
    shuffle; the outcome travels as one column, so that every user of the table
    needs the same shuffle.
    """
    line = F.col("line")
    blocked = lines.select("log_path", "line_no", F.floor(F.col("line_no") / LINE_BLOCK).alias("block"),
                           F.struct(line, record_time(line).alias("ts")).alias("read"))
    once = blocked.repartition("log_path", "block").dropDuplicates(["log_path", "block", "line_no"])
    kind = F.when(F.col("read.ts").isNotNull(), "record").when(F.col("read.line").rlike("^[0-9]"), "cut_short") \
        .otherwise("continuation")
    upto_here = Window.partitionBy("log_path", "block").orderBy("line_no") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    record_no = F.when(F.col("read.ts").isNotNull(), F.col("line_no"))
    return once.withColumn("local_owner", F.max(record_no).over(upto_here)) \
        .select("log_path", "line_no", "block", "read.*", kind.alias("kind"), "local_owner")


def _continuations(classified: DataFrame) -> DataFrame:
    """Continuation lines with ``owner``, the line_no of the closest earlier
    record in the same file (null when there is none)."""
    record_no = F.when(F.col("kind") == "record", F.col("line_no"))
    blocks = classified.groupBy("log_path", "block").agg(F.max(record_no).alias("block_last"))
    before = Window.partitionBy("log_path").orderBy("block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.select("log_path", "block", F.max("block_last").over(before).alias("earlier_owner"))
    local = classified.where(F.col("kind") == "continuation")
    return local.join(earlier, ["log_path", "block"], "left") \
        .select("log_path", "line_no", "line", F.coalesce("local_owner", "earlier_owner").alias("owner"))


def parse_mirror_log(lines: DataFrame) -> DataFrame:
    """Parse raw log lines into records and quarantined lines.

    Returns one DataFrame with a ``kind`` column.  'record' rows carry the
    record columns: log_path, line_no (the record's first line), ts (UTC, to
    the millisecond), level, event, local_path, file_url, attempt, error and
    message (continuation lines appended after newlines, in line order).
    'quarantine' rows carry log_path, line_no, text and reason: 'cut_short'
    for a non-record line starting with a digit, 'no_record' for a
    continuation line with no earlier record in its file.  Repeated
    (log_path, line_no) rows count once.
    """
    classified = _classified(lines)
    conts = _continuations(classified)
    extra = conts.where(F.col("owner").isNotNull()).groupBy("log_path", F.col("owner").alias("line_no")) \
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts")) \
        .select("log_path", "line_no", F.floor(F.col("line_no") / LINE_BLOCK).alias("block"),
                F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("extra"))
    records = classified.where(F.col("kind") == "record").join(extra, ["log_path", "block", "line_no"], "left")
    head = record_message(F.col("line"))
    message = F.when(F.col("extra").isNull(), head).otherwise(F.concat(head, F.lit("\n"), F.col("extra")))
    parsed = records.select("log_path", "line_no", "ts",
                            record_level(F.col("line")).alias("level"), message.alias("message"))
    parsed = parsed.withColumn("event", event_of(F.col("message")))
    fields = event_fields(F.col("event"), F.col("message"))
    parsed = parsed.select("log_path", "line_no", "ts", "level", "event",
                           *[fields[k].alias(k) for k in ("local_path", "file_url", "attempt", "error")],
                           "message")
    cut = classified.where(F.col("kind") == "cut_short") \
        .select("log_path", "line_no", F.col("line").alias("text"), F.lit("cut_short").alias("reason"))
    orphan = conts.where(F.col("owner").isNull()) \
        .select("log_path", "line_no", F.col("line").alias("text"), F.lit("no_record").alias("reason"))
    quarantine = cut.unionByName(orphan)
    return parsed.withColumn("kind", F.lit("record")).unionByName(
        quarantine.withColumn("kind", F.lit("quarantine")), allowMissingColumns=True)


def records_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "record").select(*RECORD_COLUMNS)


def quarantine_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)


def log_run_summary(parsed: DataFrame) -> DataFrame:
    """One row per log file: first and last record time, counts of each
    event, and how many lines were quarantined (a cut-short final line shows
    the run stopped).  Columns: log_path, started_at, ended_at, skipped,
    downloaded, attempt_failed, failed, errors, other, quarantined."""
    is_rec = F.col("kind") == "record"

    def n(cond):
        return F.count(F.when(cond, 1))
    ev = F.col("event")
    return parsed.groupBy("log_path").agg(
        F.min(F.when(is_rec, F.col("ts"))).alias("started_at"),
        F.max(F.when(is_rec, F.col("ts"))).alias("ended_at"),
        n(is_rec & (ev == "skipped")).alias("skipped"),
        n(is_rec & (ev == "downloaded")).alias("downloaded"),
        n(is_rec & (ev == "attempt_failed")).alias("attempt_failed"),
        n(is_rec & (ev == "failed")).alias("failed"),
        n(is_rec & (ev == "error")).alias("errors"),
        n(is_rec & (ev == "other")).alias("other"),
        n(F.col("kind") == "quarantine").alias("quarantined"))


def log_failure_by_url(records: DataFrame) -> DataFrame:
    """Remote files ranked by trouble: failed attempts, permanent failures,
    first and last failure time and the number of logs involved."""
    bad = records.where(F.col("event").isin("attempt_failed", "failed"))
    return bad.groupBy("file_url").agg(
        F.count(F.when(F.col("event") == "attempt_failed", 1)).alias("failed_attempts"),
        F.count(F.when(F.col("event") == "failed", 1)).alias("permanent_failures"),
        F.min("ts").alias("first_failure_at"), F.max("ts").alias("last_failure_at"),
        F.count_distinct("log_path").alias("logs"))


def log_path_history(records: DataFrame) -> DataFrame:
    """Per local path, from logs alone: downloads, skips, the first download
    time and the last time any run mentioned the path."""
    seen = records.where(F.col("event").isin("skipped", "downloaded"))
    return seen.groupBy("local_path").agg(
        F.count(F.when(F.col("event") == "downloaded", 1)).alias("downloads"),
        F.count(F.when(F.col("event") == "skipped", 1)).alias("skips"),
        F.min(F.when(F.col("event") == "downloaded", F.col("ts"))).alias("first_downloaded_at"),
        F.max("ts").alias("last_seen_at"))


def lost_downloads(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Paths the logs say were downloaded that no storage listing row holds
    (a row whose path equals it, or equals it followed by '/').  Columns:
    local_path, last_downloaded_at, downloads."""
    done = records.where(F.col("event") == "downloaded").groupBy("local_path").agg(
        F.max("ts").alias("last_downloaded_at"), F.count(F.lit(1)).alias("downloads"))
    path = F.col("path")
    held = listing.select(F.explode(F.array_distinct(F.array(
        path, F.when(path.endswith("/"), F.expr("substring(path, 1, length(path) - 1)")).otherwise(path)
    ))).alias("local_path"))
    return done.join(held, "local_path", "left_anti")


# --- Reference SQL (DuckDB) -------------------------------------------------

PARSED_LOG_CTE = r"""
lines AS (SELECT DISTINCT ON (log_path, line_no) log_path, line_no, line FROM mirror_log),
cls AS (
    SELECT *, regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - ')
              AND try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') IS NOT NULL AS is_rec
    FROM lines
),
owned AS (
    SELECT *, max(CASE WHEN is_rec THEN line_no END)
                  OVER (PARTITION BY log_path ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS owner,
           NOT is_rec AND regexp_matches(line, '^[0-9]') AS is_cut
    FROM cls
),
conts AS (
    SELECT log_path, owner, string_agg(line, chr(10) ORDER BY line_no) AS extra
    FROM owned WHERE NOT is_rec AND NOT is_cut AND owner IS NOT NULL GROUP BY ALL
),
recs AS (
    SELECT o.log_path, o.line_no,
           CAST(strptime(substr(o.line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS TIMESTAMP) AS ts,
           regexp_extract(o.line, ' - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - ', 1) AS level,
           regexp_replace(o.line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (DEBUG|INFO|WARNING|ERROR|CRITICAL) - ', '')
               || coalesce(chr(10) || c.extra, '') AS message
    FROM owned o LEFT JOIN conts c ON c.log_path = o.log_path AND c.owner = o.line_no
    WHERE o.is_rec
),
events AS (
    SELECT *, CASE WHEN regexp_matches(message, '(?s)^Skipping existing: ') THEN 'skipped'
                   WHEN regexp_matches(message, '(?s)^Downloaded: ') THEN 'downloaded'
                   WHEN regexp_matches(message, '(?s)^Retry \d+ failed for .*?: ') THEN 'attempt_failed'
                   WHEN regexp_matches(message, '(?s)^Failed permanently: ') THEN 'failed'
                   WHEN regexp_matches(message, '(?s)^Task failed: ') THEN 'error'
                   ELSE 'other' END AS event
    FROM recs
),
records AS (
    SELECT log_path, line_no, ts, level, event,
           CASE WHEN event = 'skipped' THEN regexp_extract(message, '(?s)^Skipping existing: (.*)$', 1)
                WHEN event = 'downloaded' THEN regexp_extract(message, '(?s)^Downloaded: (.*)$', 1) END AS local_path,
           CASE WHEN event = 'attempt_failed' THEN regexp_extract(message, '(?s)^Retry \d+ failed for (.*?): ', 1)
                WHEN event = 'failed' THEN regexp_extract(message, '(?s)^Failed permanently: (.*)$', 1) END AS file_url,
           CASE WHEN event = 'attempt_failed'
                THEN TRY_CAST(regexp_extract(message, '^Retry (\d+) failed', 1) AS INTEGER) END AS attempt,
           CASE WHEN event = 'attempt_failed' THEN regexp_extract(message, '(?s)^Retry \d+ failed for .*?: (.*)$', 1)
                WHEN event = 'error' THEN regexp_extract(message, '(?s)^Task failed: (.*)$', 1) END AS error,
           message
    FROM events
),
quarantine AS (
    SELECT log_path, line_no, line AS text FROM owned WHERE is_cut OR (NOT is_rec AND owner IS NULL)
)"""

PARSE_MIRROR_LOG_SQL = f"WITH {PARSED_LOG_CTE}\nSELECT * FROM records"

LOG_RUN_SUMMARY_SQL = f"""
WITH {PARSED_LOG_CTE},
r AS (SELECT log_path, min(ts) AS started_at, max(ts) AS ended_at,
             count(*) FILTER (WHERE event = 'skipped') AS skipped,
             count(*) FILTER (WHERE event = 'downloaded') AS downloaded,
             count(*) FILTER (WHERE event = 'attempt_failed') AS attempt_failed,
             count(*) FILTER (WHERE event = 'failed') AS failed,
             count(*) FILTER (WHERE event = 'error') AS errors,
             count(*) FILTER (WHERE event = 'other') AS other
      FROM records GROUP BY log_path),
q AS (SELECT log_path, count(*) AS quarantined FROM quarantine GROUP BY log_path)
SELECT coalesce(r.log_path, q.log_path) AS log_path, r.started_at, r.ended_at,
       coalesce(r.skipped, 0) AS skipped, coalesce(r.downloaded, 0) AS downloaded,
       coalesce(r.attempt_failed, 0) AS attempt_failed, coalesce(r.failed, 0) AS failed,
       coalesce(r.errors, 0) AS errors, coalesce(r.other, 0) AS other, coalesce(q.quarantined, 0) AS quarantined
FROM r FULL JOIN q ON r.log_path = q.log_path
"""

LOG_FAILURE_BY_URL_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT file_url, count(*) FILTER (WHERE event = 'attempt_failed') AS failed_attempts,
       count(*) FILTER (WHERE event = 'failed') AS permanent_failures,
       min(ts) AS first_failure_at, max(ts) AS last_failure_at, count(DISTINCT log_path) AS logs
FROM records WHERE event IN ('attempt_failed', 'failed') GROUP BY file_url
"""

LOG_PATH_HISTORY_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT local_path, count(*) FILTER (WHERE event = 'downloaded') AS downloads,
       count(*) FILTER (WHERE event = 'skipped') AS skips,
       min(ts) FILTER (WHERE event = 'downloaded') AS first_downloaded_at, max(ts) AS last_seen_at
FROM records WHERE event IN ('skipped', 'downloaded') GROUP BY local_path
"""

LOST_DOWNLOADS_SQL = f"""
WITH {PARSED_LOG_CTE}
SELECT local_path, max(ts) AS last_downloaded_at, count(*) AS downloads
FROM records r WHERE event = 'downloaded'
  AND NOT EXISTS (SELECT 1 FROM mirror_listing l WHERE l.path = r.local_path OR l.path = r.local_path || '/')
GROUP BY local_path
"""
