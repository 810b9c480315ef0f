"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables: the smallest scale and the table copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from arcmirror.operators import inventory, links, log_ledger, logs, manifest, planning, roots, snapshots
from arcmirror.plans import jobs
from oracle import assert_matches_sql

CASES = {
    "extract_links": (jobs.extract_links_job, links.EXTRACT_LINKS_SQL),
    "list_directories": (jobs.list_directories_job, links.LIST_DIRECTORIES_SQL),
    "list_files": (jobs.list_files_job, links.LIST_FILES_SQL),
    "latest_page_snapshots": (jobs.latest_page_snapshots_job, snapshots.LATEST_PAGE_SNAPSHOTS_SQL),
    "page_fetch_errors": (jobs.page_fetch_errors_job, snapshots.PAGE_FETCH_ERRORS_SQL),
    "listing_changes": (jobs.listing_changes_job, snapshots.LISTING_CHANGES_SQL),
    "validate_roots": (jobs.validate_roots_job, roots.VALIDATE_ROOTS_SQL),
    "duplicate_roots": (jobs.duplicate_roots_job, roots.DUPLICATE_ROOTS_SQL),
    "manifest_from_snapshots": (jobs.manifest_from_snapshots_job, manifest.MANIFEST_FROM_SNAPSHOTS_SQL),
    "root_directories": (jobs.root_directories_job, manifest.ROOT_DIRECTORIES_SQL),
    "fetch_pages": (jobs.fetch_pages_job, manifest.FETCH_PAGES_SQL),
    "crawl_manifest": (jobs.crawl_manifest_job, manifest.CRAWL_MANIFEST_SQL),
    "failed_listings": (jobs.failed_listings_job, manifest.FAILED_LISTINGS_SQL),
    "plan_destinations": (jobs.plan_destinations_job, planning.PLAN_DESTINATIONS_SQL),
    "limit_tasks": (jobs.limit_tasks_job, planning.LIMIT_TASKS_SQL),
    "unsafe_destinations": (jobs.unsafe_destinations_job, planning.UNSAFE_DESTINATIONS_SQL),
    "destination_conflicts": (jobs.destination_conflicts_job, planning.DESTINATION_CONFLICTS_SQL),
    "scan_inventory": (jobs.scan_inventory_job, inventory.SCAN_INVENTORY_SQL),
    "skip_existing": (jobs.skip_existing_job, inventory.SKIP_EXISTING_SQL),
    "pending_transfers": (jobs.pending_transfers_job, inventory.PENDING_TRANSFERS_SQL),
    "inventory_reconcile": (jobs.inventory_reconcile_job, inventory.INVENTORY_RECONCILE_SQL),
    "size_mismatches": (jobs.size_mismatches_job, inventory.SIZE_MISMATCHES_SQL),
    "leftover_temp_files": (jobs.leftover_temp_files_job, inventory.LEFTOVER_TEMP_FILES_SQL),
    "mirror_progress_by_directory": (jobs.mirror_progress_by_directory_job,
                                     inventory.MIRROR_PROGRESS_BY_DIRECTORY_SQL),
    "parse_mirror_log": (jobs.parse_mirror_log_job, logs.PARSE_MIRROR_LOG_SQL),
    "log_run_summary": (jobs.log_run_summary_job, logs.LOG_RUN_SUMMARY_SQL),
    "log_failure_by_url": (jobs.log_failure_by_url_job, logs.LOG_FAILURE_BY_URL_SQL),
    "log_path_history": (jobs.log_path_history_job, logs.LOG_PATH_HISTORY_SQL),
    "lost_downloads": (jobs.lost_downloads_job, logs.LOST_DOWNLOADS_SQL),
    "withdrawn_files": (jobs.withdrawn_files_job, inventory.WITHDRAWN_FILES_SQL),
    "ledger_from_logs": (jobs.ledger_from_logs_job, log_ledger.LEDGER_FROM_LOGS_SQL),
    "stale_mirror_files": (jobs.stale_mirror_files_job, inventory.STALE_MIRROR_FILES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, folder):
    tables = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    job, sql = CASES[name]
    assert_matches_sql(job(spark, tables), sql, tables)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_copies_match_reference_sql(spark, folder):
    tables = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    assert_matches_sql(jobs.repair_mirror_job(spark, tables), inventory.BAD_COPIES_SQL, tables, ["root_id", "rel_path", "file_url", "reason"])
