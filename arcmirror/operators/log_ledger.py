"""Ledger rows of past runs, rebuilt from their log files.

A log names a finished task either by its local path or by its URL; the planned
tasks supply the other.  Failed attempts belong to the next end of the same URL
in the same log.  They are assigned by counting ends within one URL's records, so
no step sorts a whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .logs import PARSED_LOG_CTE
from .planning import PLAN_CTE, TASK_KEY

LOG_LEDGER_COLUMNS = ["log_path", "line_no", "status", "file_url", "local_path", "attempts", "finished_at", "failures"]


def ledger_from_logs(records: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per task end ('skipped', 'downloaded' or 'failed') in parsed log
    records.

    ``failures`` holds the errors of the URL's failed attempts since its previous
    end in that log, in order of time and line; attempts that no end follows give no
    row.  ``attempts`` counts them, and the successful one.  Where several tasks
    share a path or URL, the first in discovery order is meant; without any task the
    missing name stays null and no failures are known.
    """
    ends = records.where(F.col("event").isin("skipped", "downloaded", "failed"))
    order = F.struct(*TASK_KEY)
    urls = tasks.groupBy(F.col("destination").alias("local_path")).agg(F.min_by("file_url", order).alias("file_url"))
    paths = tasks.groupBy("file_url").agg(F.min_by("destination", order).alias("local_path"))
    common = ["log_path", "line_no", "ts", "event"]
    named = ends.where("event <> 'failed'").select(*common, "local_path").join(urls, "local_path", "left") \
        .unionByName(ends.where("event = 'failed'").select(*common, "file_url").join(paths, "file_url", "left"))
    tries = records.where("event = 'attempt_failed'").select(*common, "file_url", F.lit(None).cast("string").alias("local_path"), "error")
    known = named.where("file_url is not null").withColumn("error", F.lit(None).cast("string")).unionByName(tries)
    is_end = F.col("event") != "attempt_failed"
    earlier = Window.partitionBy("log_path", "file_url").orderBy("ts", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    grouped = known.withColumn("interval", F.count(F.when(is_end, 1)).over(earlier)).groupBy("log_path", "file_url", "interval").agg(
        F.max(F.when(is_end, F.struct("line_no", "event", "local_path", "ts"))).alias("end"),
        F.sort_array(F.collect_list(F.when(~is_end, F.struct("ts", "line_no", "error")))).alias("tries")).where("end is not null")
    rows = grouped.select("log_path", "end.*", "file_url", F.col("tries.error").alias("failures"))
    unknown = named.where("file_url is null").withColumn("failures", F.array().cast("array<string>"))
    attempts = F.size("failures") + (F.col("event") == "downloaded").cast("int")
    return rows.unionByName(unknown).withColumn("attempts", attempts).withColumnsRenamed({"event": "status", "ts": "finished_at"}) \
        .select(*LOG_LEDGER_COLUMNS)


# --- Reference SQL (DuckDB) -------------------------------------------------

LEDGER_FROM_LOGS_SQL = f"""
WITH {PLAN_CTE}, {PARSED_LOG_CTE.replace("lines AS", "log_lines AS", 1).replace("FROM lines", "FROM log_lines")},
urls AS (SELECT destination, arg_min(file_url, (root_id, dir_pos, file_pos)) AS url FROM plan GROUP BY destination),
paths AS (SELECT file_url, arg_min(destination, (root_id, dir_pos, file_pos)) AS path FROM plan GROUP BY file_url),
ends AS (
    SELECT r.log_path, r.line_no, r.ts, r.event, coalesce(r.file_url, u.url) AS file_url, coalesce(r.local_path, p.path) AS local_path
    FROM records r LEFT JOIN urls u ON u.destination = r.local_path LEFT JOIN paths p ON p.file_url = r.file_url
    WHERE r.event IN ('skipped', 'downloaded', 'failed')
),
spans AS (
    SELECT *, lag((ts, line_no)) OVER (PARTITION BY log_path, file_url ORDER BY ts, line_no) AS since FROM ends
),
tries AS (
    SELECT s.log_path, s.line_no, list(r.error ORDER BY r.ts, r.line_no) AS failures
    FROM spans s JOIN records r ON r.log_path = s.log_path AND r.file_url = s.file_url AND r.event = 'attempt_failed'
     AND (r.ts, r.line_no) < (s.ts, s.line_no) AND (s.since IS NULL OR (r.ts, r.line_no) > s.since)
    GROUP BY ALL
)
SELECT s.log_path, s.line_no, s.event AS status, s.file_url, s.local_path,
       CAST(coalesce(len(t.failures), 0) + CASE WHEN s.event = 'downloaded' THEN 1 ELSE 0 END AS INTEGER) AS attempts,
       s.ts AS finished_at, coalesce(t.failures, []) AS failures
FROM spans s LEFT JOIN tries t ON t.log_path = s.log_path AND t.line_no = s.line_no
"""
