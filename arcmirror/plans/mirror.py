"""Whole mirror runs.

``mirror_archive`` is the run a scheduler starts: validate the roots
(quarantining invalid ones), crawl every valid root, plan destinations,
apply the per-run cap, then decide every capped task in this order --
unsafe path -> 'error'; destination already in the inventory -> 'skipped';
loser of a shared destination -> 'skipped' (same root) or 'error' (other
root) -- and transfer the rest with retries.  One ledger row per capped
task is written once; audit events are appended; failures are written to
their own table.  A failed task never fails the run.

The inventory is the stored mirror listing (if given) plus a live listing
of every valid root's download folder, so files finished by an earlier run
-- even an interrupted one -- count as present.  Temporary files of
interrupted transfers have their own dot-prefixed names and never stand in
for a destination.

State layout under ``state_dir``: ``rejected_roots/``, ``crawl/run=<id>/``
(pages, failed listings), ``tasks/run=<id>/``, ``decisions/run=<id>/``,
``transfers/run=<id>/``,
``ledger/run=<id>/``, ``failures/run=<id>/`` and ``audit/run=<id>/``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import destination, directory_of, folder_prefix, is_unsafe
from ..operators.checksums import file_checksums
from ..operators.common import bounded_broadcast
from ..operators.inventory import bad_copies, scan_inventory
from ..operators.ledger import audit_events, isolate_failures
from ..operators.planning import TASK_KEY, conflict_losers, limit_tasks, plan_manifest
from ..operators.roots import check_roots, rejected_roots, valid_roots
from ..operators.transfer import LEDGER_COLUMNS, LEDGER_SCHEMA, transfer_with_retry
from ..session import stored
from ..sources.storage import Storage, storage_listing
from .crawl import crawl

MIRROR_LEDGER_COLUMNS = ["root_id", "dir_pos", "directory", "file_pos", "file_url", "rel_path", "status",
                         "attempts", "bytes", "error", "finished_at", "failures"]


def _no_failures():
    return F.expr("cast(array() as array<struct<ts:timestamp,error:string>>)")


def prior_requests(ledger: DataFrame) -> DataFrame:
    """Requests already made per URL by a run: (file_url, prior_requests)."""
    return ledger.groupBy("file_url").agg(F.sum("attempts").cast("long").alias("prior_requests"))


def current_inventory(roots: DataFrame, storage: Storage, listing: DataFrame | None = None) -> DataFrame:
    """What exists now under each root's download folder: the stored
    listing, if any, plus a live listing of the folders."""
    folders = roots.select(folder_prefix(F.col("download_dir")).alias("folder"))
    live = storage_listing(folders, storage)
    entries = live if listing is None else listing.select(*live.columns).unionByName(live)
    return scan_inventory(entries, roots)


def decide(capped: DataFrame, inventory: DataFrame) -> DataFrame:
    """Capped tasks with ``decided``: 'error', 'skipped' or null (transfer),
    and the error text for decided errors."""
    present = inventory.select("root_id", "rel_path", F.lit(True).alias("present"))
    losers = conflict_losers(capped).withColumnRenamed("resolution", "conflict")
    joined = capped.join(present, ["root_id", "rel_path"], "left").join(losers, TASK_KEY, "left")
    unsafe = is_unsafe(F.col("rel_path"))
    decided = (F.when(unsafe, "error").when(F.col("present").isNotNull(), "skipped")
               .when(F.col("conflict").isNotNull(), F.col("conflict")))
    error = (F.when(unsafe, F.lit("unsafe destination: path escapes the download folder"))
             .when(F.col("present").isNull() & (F.col("conflict") == "error"),
                   F.lit("destination conflict: an earlier task of another root writes this destination")))
    return joined.withColumn("decided", decided).withColumn("decided_error", error).drop("present", "conflict")


def mirror_archive(roots: DataFrame, page_opener, file_opener, storage: Storage, state_dir: str, *,
                   listing: DataFrame | None = None, max_files: int | None = None, retry_delay: float = 2.0,
                   prior: DataFrame | None = None, stop_after: int | None = None, crawl_workers: int | None = None,
                   crawl_timeout: float = 10.0, crawl_retries: int = 3) -> DataFrame:
    """Run the mirror once and return this run's stored ledger."""
    spark = roots.sparkSession
    run = uuid.uuid4().hex[:12]
    rejected_roots(roots).write.mode("append").parquet(f"{state_dir}/rejected_roots")
    valid = valid_roots(roots)
    manifest = crawl(valid, page_opener, f"{state_dir}/crawl/run={run}", num_workers=crawl_workers,
                     timeout=crawl_timeout, retries=crawl_retries)
    tasks_path = f"{state_dir}/tasks/run={run}"
    limit_tasks(plan_manifest(manifest), max_files).write.parquet(tasks_path)
    capped = spark.read.parquet(tasks_path)
    # Decisions read the live storage listing, so they are stored before any
    # transfer starts; evaluated later they would see this run's own files.
    decided_path = f"{state_dir}/decisions/run={run}"
    decide(capped, current_inventory(valid, storage, listing)).write.parquet(decided_path)
    decided = spark.read.parquet(decided_path)
    settled = decided.where(F.col("decided").isNotNull()).select(
        "root_id", "dir_pos", "file_pos", "file_url", "rel_path", F.col("decided").alias("status"),
        F.lit(0).alias("attempts"), F.lit(None).cast("long").alias("bytes"),
        F.col("decided_error").alias("error"), F.current_timestamp().alias("finished_at"),
        _no_failures().alias("failures"))
    moved = transfer_with_retry(decided.where(F.col("decided").isNull()), file_opener, storage,
                                f"{state_dir}/transfers/run={run}", retry_delay=retry_delay,
                                prior=prior, stop_after=stop_after)
    outcomes = settled.select(*LEDGER_COLUMNS).unionByName(moved.select(*LEDGER_COLUMNS))
    ledger = outcomes.withColumn("directory", directory_of(F.col("rel_path"))).select(*MIRROR_LEDGER_COLUMNS)
    ledger_path = f"{state_dir}/ledger/run={run}"
    ledger.write.parquet(ledger_path)
    written = spark.read.parquet(ledger_path)
    isolate_failures(written).write.parquet(f"{state_dir}/failures/run={run}")
    audit_events(written).write.mode("append").parquet(f"{state_dir}/audit/run={run}")
    return written


def empty_ledger(spark) -> DataFrame:
    schema = LEDGER_SCHEMA.replace("dir_pos int,", "dir_pos int, directory string,")
    return spark.createDataFrame([], schema).select(*MIRROR_LEDGER_COLUMNS)


def mirror_single_root(roots: DataFrame, root_id: int, page_opener, file_opener, storage: Storage,
                       state_dir: str, *, listing: DataFrame | None = None, max_files: int = 4,
                       retry_delay: float = 2.0) -> DataFrame:
    """Mirror the one root ``root_id`` as a run configuration, with the
    fixed cap of four files.  An invalid or unknown root stops the run
    before any request: no rows, nothing written."""
    spark = roots.sparkSession
    config = roots.where(F.col("root_id") == root_id)
    checked = check_roots(config).select("valid", "download_dir").collect()
    if len(checked) != 1 or not checked[0]["valid"]:
        return empty_ledger(spark)
    storage.makedirs(checked[0]["download_dir"])
    return mirror_archive(config, page_opener, file_opener, storage, state_dir, listing=listing,
                          max_files=max_files, retry_delay=retry_delay)


def resume_mirror(roots: DataFrame, page_opener, file_opener, storage: Storage, state_dir: str, *,
                  stop_after: int = 2, **kw) -> DataFrame:
    """Run the mirror, stopping each transfer partition after ``stop_after``
    finished transfers, then run it again on the same destination.  The
    host's request counts carry over from the stopped run.  Returns the
    second run's ledger."""
    first = mirror_archive(roots, page_opener, file_opener, storage, state_dir, stop_after=stop_after, **kw)
    return mirror_archive(roots, page_opener, file_opener, storage, state_dir,
                          prior=prior_requests(first), **kw)


def retry_failed_tasks(ledger: DataFrame, roots: DataFrame, file_opener, storage: Storage, state_dir: str, *,
                       retry_delay: float = 2.0) -> DataFrame:
    """Resubmit a run's 'failed' tasks with a fresh budget of their root's
    retries.  Request counts continue from that run; a destination present
    by now gives 'skipped'.  Appends the outcomes to the ledger table."""
    spark = ledger.sparkSession
    failed = isolate_failures(ledger).where(F.col("status") == "failed")
    settings = valid_roots(roots).select("root_id", "download_dir", "retries", "timeout_s", "num_workers")
    tasks = failed.join(settings, "root_id").withColumn(
        "destination", F.concat(folder_prefix(F.col("download_dir")), F.col("rel_path")))
    run = uuid.uuid4().hex[:12]
    moved = transfer_with_retry(tasks, file_opener, storage, f"{state_dir}/transfers/run={run}",
                                retry_delay=retry_delay, prior=prior_requests(ledger))
    out = moved.select(*LEDGER_COLUMNS)
    path = f"{state_dir}/ledger/run={run}"
    out.withColumn("directory", directory_of(F.col("rel_path"))).select(*MIRROR_LEDGER_COLUMNS).write.parquet(path)
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def repair_mirror(tasks: DataFrame, roots: DataFrame, listing: DataFrame, hosted: DataFrame, file_opener, storage: Storage,
                  state_dir: str, *, retry_delay: float = 2.0) -> DataFrame:
    """Fetch again every stored copy that is empty, partial or older than the
    host's file (see ``bad_copies``), with the root's retries.

    A copy keeps its old bytes until the new ones are complete, so a failed repair
    leaves it as it was.  Appends the outcomes to the ledger table.  Columns:
    root_id, rel_path, file_url, reason, status, attempts, bytes, error."""
    run = uuid.uuid4().hex[:12]
    bad = stored(bad_copies(tasks, roots, listing, hosted), tasks.sparkSession, "bad-copies")
    moved = transfer_with_retry(bad, file_opener, storage, f"{state_dir}/transfers/run={run}", retry_delay=retry_delay, replace=True)
    moved.withColumn("directory", directory_of(F.col("rel_path"))).select(*MIRROR_LEDGER_COLUMNS) \
        .write.parquet(f"{state_dir}/ledger/run={run}")
    return moved.join(bad.select(*TASK_KEY, "reason"), TASK_KEY).select(
        "root_id", "rel_path", "file_url", "reason", "status", "attempts", "bytes", "error")


def mirror_checksums(ledger: DataFrame, roots: DataFrame, storage: Storage, state_dir: str) -> DataFrame:
    """Size and SHA-256 of every file that a run downloaded, read back from
    storage and written as the table ``checksums`` of ``state_dir``.  Columns:
    root_id, rel_path, file_url, size_bytes, sha256."""
    folders = bounded_broadcast(roots.select("root_id", "download_dir"))
    copied = ledger.where("status = 'downloaded'").join(folders, "root_id") \
        .select("root_id", "rel_path", "file_url", destination(F.col("download_dir"), F.col("rel_path")).alias("destination"))
    path = f"{state_dir}/checksums/run={uuid.uuid4().hex[:12]}"
    file_checksums(copied, storage).drop("destination").write.parquet(path)
    return ledger.sparkSession.read.parquet(path)
