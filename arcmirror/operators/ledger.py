"""Reading a mirror ledger: failures to resubmit, audit events and a
per-root summary.  All three are plain projections and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import host_of

FAILURE_COLUMNS = ["root_id", "dir_pos", "directory", "file_pos", "file_url", "rel_path",
                   "status", "attempts", "error"]
AUDIT_COLUMNS = ["root_id", "dir_pos", "file_pos", "event", "attempt", "level", "rel_path",
                 "file_url", "ts", "error"]


def isolate_failures(ledger: DataFrame) -> DataFrame:
    """Tasks a run could not complete ('failed' or 'error'), shaped so they
    can be passed back as tasks."""
    return ledger.where(F.col("status").isin("failed", "error")).select(*FAILURE_COLUMNS)


def audit_events(ledger: DataFrame) -> DataFrame:
    """Levelled events of a ledger, one per skip, failed attempt, download,
    permanent failure and task error.

    skipped -> 'skipped' INFO (attempt 0); each failed attempt ->
    'attempt_failed' WARNING (its 1-based number and error); downloaded ->
    'downloaded' INFO (the successful attempt); failed -> 'failed' ERROR
    (attempt = attempts); error -> 'error' ERROR (attempt 0).
    """
    base = ["root_id", "dir_pos", "file_pos", "rel_path", "file_url"]
    attempts = ledger.select(*base, F.posexplode("failures").alias("pos", "f")).select(
        *base, F.lit("attempt_failed").alias("event"), (F.col("pos") + 1).cast("int").alias("attempt"),
        F.lit("WARNING").alias("level"), F.col("f.ts").alias("ts"), F.col("f.error").alias("error"))
    status = F.col("status")
    final = ledger.where(status.isin("skipped", "downloaded", "failed", "error")).select(
        *base, status.alias("event"),
        F.when(status.isin("downloaded", "failed"), F.col("attempts")).otherwise(F.lit(0)).cast("int")
        .alias("attempt"),
        F.when(status.isin("skipped", "downloaded"), "INFO").otherwise("ERROR").alias("level"),
        F.coalesce(F.col("finished_at"), F.current_timestamp()).alias("ts"),
        F.when(status.isin("failed", "error"), F.col("error")).alias("error"))
    return attempts.unionByName(final).select(*AUDIT_COLUMNS)


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per (root_id, status): tasks, attempts, failed attempts and bytes
    copied (null bytes count as 0)."""
    return ledger.groupBy("root_id", "status").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum(F.coalesce(F.size("failures"), F.lit(0))).cast("bigint").alias("failed_attempts"),
        F.sum(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("bytes"))


def host_request_load(ledger: DataFrame) -> DataFrame:
    """Per archive host, what a run asked of it: tasks, requests (attempts),
    failed attempts, downloads and bytes -- to check that politeness limits
    and retry budgets hold.  Columns: host, tasks, requests, failed_attempts,
    downloaded, bytes."""
    return ledger.withColumn("host", host_of(F.col("file_url"))).groupBy("host").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum("attempts").cast("bigint").alias("requests"),
        F.sum(F.coalesce(F.size("failures"), F.lit(0))).cast("bigint").alias("failed_attempts"),
        F.count(F.when(F.col("status") == "downloaded", 1)).alias("downloaded"),
        F.sum(F.coalesce("bytes", F.lit(0))).cast("bigint").alias("bytes"))
