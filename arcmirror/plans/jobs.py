"""Job entry points: each takes a Spark session and a folder of stored tables
and returns the job's result DataFrame.

These are the functions a scheduler (or a notebook) calls; they read the
tables, compose the operators and fix the job's parameters to the defaults
the operators document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.urls import request_url
from ..operators import inventory as inv
from ..operators import ledger as ledger_ops
from ..operators import links, log_ledger, logs, manifest, planning, roots, snapshots, transfer
from ..operators.fetch import fetch_pages
from ..session import new_run_dir, stored
from ..sources.openers import ReplayFiles, ReplayPages
from ..sources.storage import Storage
from ..sources.tables import read_table
from ..streaming import logs as stream_logs
from ..streaming import manifest as streams
from ..streaming import mirror as stream_mirrors
from . import mirror
from .crawl import crawl, crawl_manifest, failed_listings


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# --- Crawl store ------------------------------------------------------------

def extract_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.extract_links(read_table(spark, tables_dir, "index_pages"))


def list_directories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.list_directories(read_table(spark, tables_dir, "index_pages"))


def list_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return links.list_files(read_table(spark, tables_dir, "index_pages"))


def latest_page_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.latest_page_snapshots(read_table(spark, tables_dir, "index_pages"))


def page_fetch_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.page_fetch_errors(read_table(spark, tables_dir, "index_pages"))


def listing_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.listing_changes(read_table(spark, tables_dir, "index_pages"))


def _good_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL's latest successful page with its hrefs, stored once: the
    manifest reads it for root pages and again for directory pages."""
    pages = read_table(spark, tables_dir, "index_pages")
    return stored(snapshots.latest_good_pages(pages), spark, "latest-pages")


def manifest_from_snapshots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_table(spark, tables_dir, "archive_roots")
    return manifest.manifest_with_settings(manifest.crawlable_roots(r), _good_pages(spark, tables_dir)) \
        .select(*manifest.MANIFEST_COLUMNS)


def request_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing page and file of the crawl store with the address that a
    client requests for it."""
    pages = read_table(spark, tables_dir, "index_pages").select("url")
    files = manifest_from_snapshots_job(spark, tables_dir).select(F.col("file_url").alias("url"))
    return pages.unionByName(files).distinct().withColumn("request_url", request_url(F.col("url")))


def root_directories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = read_table(spark, tables_dir, "archive_roots")
    return manifest.root_directories_from(r, _good_pages(spark, tables_dir))


# --- Roots --------------------------------------------------------------------

def validate_roots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every root and write the rejected ones, with their reason, to a
    quarantine table in the run folder."""
    registered = read_table(spark, tables_dir, "archive_roots")
    roots.rejected_roots(registered).write.parquet(f"{new_run_dir(spark, 'validate-roots')}/rejected_roots")
    return roots.validate_roots(registered)


def duplicate_roots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roots.duplicate_roots(read_table(spark, tables_dir, "archive_roots"))


# --- Planning and inventory ---------------------------------------------------

def _planned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned tasks of the valid roots, with their settings."""
    r = read_table(spark, tables_dir, "archive_roots")
    return planning.plan_manifest(manifest.manifest_with_settings(roots.valid_roots(r),
                                                                 _good_pages(spark, tables_dir)))


def _plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _planned(spark, tables_dir).select(*planning.PLAN_COLUMNS)


def _plan_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan, stored as a table in the run folder for jobs that read it
    twice, so link extraction over all pages runs once."""
    return stored(_plan(spark, tables_dir), spark, "plan")


def _inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, listing = _tables(spark, tables_dir, "archive_roots", "mirror_listing")
    return inv.scan_inventory(listing, r)


def plan_destinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _plan(spark, tables_dir)


def limit_tasks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.limit_tasks(_plan(spark, tables_dir), 4)


def unsafe_destinations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.unsafe_destinations(_plan(spark, tables_dir))


def destination_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.destination_conflicts(_plan_once(spark, tables_dir))


def scan_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inventory(spark, tables_dir)


def skip_existing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.skip_existing(_plan(spark, tables_dir), _inventory(spark, tables_dir))


def pending_transfers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.pending_transfers(_plan_once(spark, tables_dir), _inventory(spark, tables_dir))


def inventory_reconcile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.inventory_reconcile(_plan(spark, tables_dir), _inventory(spark, tables_dir))


def size_mismatches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.size_mismatches(_plan(spark, tables_dir), _inventory(spark, tables_dir),
                               read_table(spark, tables_dir, "served_files"))


def leftover_temp_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.leftover_temp_files(_inventory(spark, tables_dir))


def mirror_progress_by_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.mirror_progress_by_directory(_plan(spark, tables_dir), _inventory(spark, tables_dir))


def stale_mirror_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, listing, served = _tables(spark, tables_dir, "archive_roots", "mirror_listing", "served_files")
    return inv.stale_mirror_files(_plan(spark, tables_dir), listing, r, served)


def withdrawn_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files that may be removed, as the archive no longer offers them."""
    return inv.withdrawn_files(*_tables(spark, tables_dir, "archive_roots", "index_pages", "mirror_listing"))


# --- Mirror logs ----------------------------------------------------------------

def _parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_mirror_log(read_table(spark, tables_dir, "mirror_log"))


def parse_mirror_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the logs, store records and quarantine once as an audit table
    partitioned by kind, and return the stored records."""
    out = f"{new_run_dir(spark, 'mirror-log-audit')}/audit"
    _parsed_log(spark, tables_dir).write.partitionBy("kind").parquet(out)
    return spark.read.parquet(out).where(F.col("kind") == "record").select(*logs.RECORD_COLUMNS)


def log_run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_run_summary(_parsed_log(spark, tables_dir))


def log_failure_by_url_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_failure_by_url(logs.records_of(_parsed_log(spark, tables_dir)))


def log_path_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_path_history(logs.records_of(_parsed_log(spark, tables_dir)))


def lost_downloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.lost_downloads(logs.records_of(_parsed_log(spark, tables_dir)),
                               read_table(spark, tables_dir, "mirror_listing"))


def ledger_from_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the ledger of past runs from their logs and append it to the
    ledger table of a run folder.  The parsed records are stored first, as several
    steps read them."""
    ledger = log_ledger.ledger_from_logs(parse_mirror_log_job(spark, tables_dir), _plan_once(spark, tables_dir))
    path = f"{new_run_dir(spark, 'ledger-from-logs')}/ledger"
    ledger.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# --- Fetching, transferring and mirroring ---------------------------------------
# These jobs replay the stored crawl (index_pages) and the hosted files
# (served_files) as the network, and write into a fresh mirror folder under
# the run folder; the storage listing stands for what the mirror held before.

def _replay(spark: SparkSession, tables_dir: str, label: str):
    state = new_run_dir(spark, label)
    pages, served = _tables(spark, tables_dir, "index_pages", "served_files")
    return state, ReplayPages(pages), ReplayFiles(served), Storage(mount=f"{state}/mirror")


def fetch_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, page_host, _, _ = _replay(spark, tables_dir, "fetch-pages")
    urls = read_table(spark, tables_dir, "index_pages").select("url")
    return fetch_pages(urls, page_host, f"{state}/pages", num_workers=8, timeout=10, retries=3)


def crawl_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, page_host, _, _ = _replay(spark, tables_dir, "crawl")
    return crawl_manifest(read_table(spark, tables_dir, "archive_roots"), page_host, state)


def failed_listings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl every root (replayed) and report, per root, the listings that failed."""
    state, page_host, _, _ = _replay(spark, tables_dir, "failed-listings")
    registered = read_table(spark, tables_dir, "archive_roots")
    crawl(registered, page_host, state)
    return failed_listings(registered, spark.read.parquet(f"{state}/pages"))


def _pending_with_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    r, listing = _tables(spark, tables_dir, "archive_roots", "mirror_listing")
    tasks = stored(_planned(spark, tables_dir), spark, "planned-tasks")
    return planning.pending_transfers(tasks, inv.scan_inventory(listing, r))


def transfer_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, _, file_host, storage = _replay(spark, tables_dir, "transfer-files")
    return transfer.transfer_files(_pending_with_settings(spark, tables_dir), file_host, storage,
                                   f"{state}/ledger")


def transfer_with_retry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, _, file_host, storage = _replay(spark, tables_dir, "transfer-retry")
    return transfer.transfer_with_retry(_pending_with_settings(spark, tables_dir), file_host, storage,
                                        f"{state}/ledger", retry_delay=2.0)


def _mirror_run(spark: SparkSession, tables_dir: str, label: str, **kw) -> tuple[DataFrame, tuple]:
    state, page_host, file_host, storage = _replay(spark, tables_dir, label)
    r, listing = _tables(spark, tables_dir, "archive_roots", "mirror_listing")
    ledger = mirror.mirror_archive(r, page_host, file_host, storage, state, listing=listing, **kw)
    return ledger, (state, file_host, storage, r)


def mirror_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _mirror_run(spark, tables_dir, "mirror", max_files=None, retry_delay=2.0)[0]


def mirror_checksums_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror everything, then read back and hash each file that was copied."""
    ledger, (state, _, storage, r) = _mirror_run(spark, tables_dir, "mirror-checksums")
    return mirror.mirror_checksums(ledger, r, storage, state)


def repair_mirror_job(spark: SparkSession, tables_dir: str, storage: Storage | None = None, listing: DataFrame | None = None) -> DataFrame:
    """Replace the bad copies of a mirror.  ``storage`` holds it (by default a new,
    empty one), and ``listing`` says what it held (by default the stored listing)."""
    state, _, file_host, fresh = _replay(spark, tables_dir, "repair")
    r, given, served = _tables(spark, tables_dir, "archive_roots", "mirror_listing", "served_files")
    return mirror.repair_mirror(stored(_planned(spark, tables_dir), spark, "planned-tasks"), r, given if listing is None else listing,
                                inv.hosted_files(served), file_host, storage or fresh, state)


def mirror_single_root_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror the first registered root (smallest root_id) with the fixed cap of four."""
    state, page_host, file_host, storage = _replay(spark, tables_dir, "mirror-one")
    r, listing = _tables(spark, tables_dir, "archive_roots", "mirror_listing")
    first = r.agg(F.min("root_id").alias("root_id")).collect()[0]["root_id"]
    return mirror.mirror_single_root(r, first, page_host, file_host, storage, state, listing=listing)


def resume_mirror_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, page_host, file_host, storage = _replay(spark, tables_dir, "mirror-resume")
    r, listing = _tables(spark, tables_dir, "archive_roots", "mirror_listing")
    return mirror.resume_mirror(r, page_host, file_host, storage, state, listing=listing, stop_after=2)


def isolate_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, (state, _, _, _) = _mirror_run(spark, tables_dir, "mirror-failures")
    return spark.read.parquet(f"{state}/failures").select(*ledger_ops.FAILURE_COLUMNS)


def retry_failed_tasks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, (state, file_host, storage, r) = _mirror_run(spark, tables_dir, "mirror-retry")
    return mirror.retry_failed_tasks(ledger, r, file_host, storage, state)


def audit_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, (state, _, _, _) = _mirror_run(spark, tables_dir, "mirror-audit")
    return spark.read.parquet(f"{state}/audit").select(*ledger_ops.AUDIT_COLUMNS)


def host_request_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.host_request_load(_mirror_run(spark, tables_dir, "mirror-host-load")[0])


def ledger_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.ledger_summary(_mirror_run(spark, tables_dir, "mirror-summary")[0])


# --- Streams ------------------------------------------------------------------
# The stored table's file is read as a file stream (new files dropped into
# the folder later are picked up by the next run with the same ``folder``).

#: Bytes of files that a stream takes in at a time.
STREAM_BATCH = 1 << 30


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return streams.table_stream(spark, tables_dir, f"{name}.parquet", bytes_per_batch=STREAM_BATCH)


def stream_manifest_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_dir(spark, "stream-manifest")
    pages = _stream(spark, tables_dir, "index_pages")
    return streams.stream_manifest(spark, pages, read_table(spark, tables_dir, "archive_roots"), folder)


def stream_pending_transfers_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_dir(spark, "stream-pending")
    pages = _stream(spark, tables_dir, "index_pages")
    r, listing = _tables(spark, tables_dir, "archive_roots", "mirror_listing")
    return streams.stream_pending_transfers(spark, pages, r, listing, folder)


def stream_log_audit_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_dir(spark, "stream-log-audit")
    lines = _stream(spark, tables_dir, "mirror_log")
    return stream_logs.stream_log_audit(spark, lines, folder)[0]


def stream_mirror_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    state, _, file_host, storage = _replay(spark, tables_dir, "stream-mirror")
    pages = _stream(spark, tables_dir, "index_pages")
    r, listing = _tables(spark, tables_dir, "archive_roots", "mirror_listing")
    return stream_mirrors.stream_mirror(spark, pages, r, file_host, storage, state, listing=listing)
