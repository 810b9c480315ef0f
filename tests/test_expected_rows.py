"""Reports over small made-up tables, against rows worked out by hand."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from arcmirror.operators import inventory, ledger, links, logs, manifest, roots, snapshots
from arcmirror.operators.common import with_lanes
from arcmirror.operators.transfer import LEDGER_SCHEMA
from arcmirror.plans import mirror
from arcmirror.plans.crawl import crawl, failed_listings
from arcmirror.sources.openers import ReplayFiles, ReplayPages
from arcmirror.sources.storage import Storage

HOST = "https://data.example/"
ROOT_SCHEMA = ("root_id long, base_url string, num_workers int, download_dir string, file_filter string, "
               "timeout_s double, retries int, registered_at timestamp")
PAGE_SCHEMA = "page_id long, url string, fetched_at timestamp, http_status int, html string, fetch_error string"


def at(hour: int, day: int = 1) -> datetime:
    return datetime(2025, 3, day, hour)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


@pytest.fixture(scope="module")
def registered(spark):
    return spark.createDataFrame([
        (1, HOST, 2, "/m/one", "compounds", 5.0, 2, at(3)),
        (2, HOST, 4, "/m/two/", "compounds", 5.0, 2, at(1)),
        (3, "https://other.example/", 0, "/m/three", "", 5.0, 2, at(1)),
        (4, None, 0, "/m/four", "", 5.0, 2, at(1)),
    ], ROOT_SCHEMA)


@pytest.fixture(scope="module")
def pages(spark):
    listing = '<a href="../">up</a><a href="a/">a</a><a href="b/">b</a>'
    made = [
        (1, HOST, at(1), 200, '<a href="a/">a</a><a href="old/">old</a>', None),
        (2, HOST, at(2), 500, "<a href='error/'>e</a>", None),
        (3, HOST, at(3, day=2), 200, listing, None),
        (4, HOST + "a/", at(4), 200, '<a href="compounds_1.parquet">1</a><a href="notes.txt">n</a>', None),
        (5, HOST + "b/", at(5), None, None, "timeout"),
        (6, HOST + "c/", at(6), 200, "", None),
    ]
    return spark.createDataFrame(made + made[2:3], PAGE_SCHEMA)


def test_roots(registered):
    assert rows(roots.validate_roots(registered)) == [
        (1, True, None), (2, True, None), (3, False, "bad_num_workers"), (4, False, "missing_setting")]
    assert rows(roots.duplicate_roots(registered)) == [(1, HOST, 2, 2), (2, HOST, 2, 2)]


def test_stored_pages(pages, registered):
    assert rows(links.list_directories(pages)) == [
        (1, HOST, 0, "a"), (1, HOST, 1, "old"), (3, HOST, 0, "a"), (3, HOST, 1, "b")]
    assert rows(snapshots.page_fetch_errors(pages), "page_id", "kind") == [
        (2, "http_error"), (5, "no_response"), (6, "empty")]
    assert rows(snapshots.latest_page_snapshots(pages)) == [
        (HOST, 3, at(3, day=2), 200, True, 3, at(3, day=2)),
        (HOST + "a/", 4, at(4), 200, True, 1, at(4)),
        (HOST + "b/", 5, at(5), None, False, 1, None),
        (HOST + "c/", 6, at(6), 200, True, 1, at(6))]
    assert rows(snapshots.listing_changes(pages), "page_id", "href", "change") == [
        (3, "../", "added"), (3, "b/", "added"), (3, "old/", "removed")]
    assert rows(manifest.root_directories(registered, pages), "root_id", "directory", "listed") == [
        (1, "a", True), (1, "b", False), (2, "a", True), (2, "b", False)]


def test_page_bodies_are_not_shuffled(pages):
    for job in (links.extract_links, links.list_directories, links.list_files, snapshots.listing_changes, snapshots.latest_good_pages):
        plan = job(pages)._jdf.queryExecution().executedPlan().toString()
        below = [line for line in plan.splitlines() if "Aggregate(" in line or "Sort [" in line]
        assert below and not any("html" in line for line in below), job.__name__


def test_latest_good_pages_beyond_the_broadcast_limit(pages, monkeypatch):
    near = rows(snapshots.latest_good_pages(pages))
    monkeypatch.setattr(snapshots, "BROADCAST_ROW_LIMIT", 0)
    assert rows(snapshots.latest_good_pages(pages)) == near
    assert [r[:2] for r in near] == [(HOST, 3), (HOST + "a/", 4), (HOST + "c/", 6)]


def test_crawl_records_failed_listings(spark, pages, registered):
    state = tempfile.mkdtemp(prefix="run-crawl-")
    found = crawl(registered, ReplayPages(pages), state, retries=2)
    assert rows(found, "root_id", "directory", "file_url") == [
        (k, "a", HOST + "a/compounds_1.parquet") for k in (1, 2)]
    fetched = spark.read.parquet(f"{state}/pages")
    assert rows(failed_listings(registered, fetched), "root_id", "level", "url", "http_status", "attempts") == [
        (1, "directory", HOST + "b/", None, 2), (2, "directory", HOST + "b/", None, 2),
        (3, "root", "https://other.example/", 404, 1)]


def test_each_host_has_its_own_lanes(spark):
    urls = spark.range(200).select(
        F.concat(F.lit("https://h"), F.col("id") % 2, F.lit(".example/"), "id").alias("url"),
        (F.col("id") % 2 * 3 + 2 + F.col("id") % 4).cast("int").alias("num_workers"))
    lanes = with_lanes(urls, "url").groupBy("host").agg(F.count_distinct("lane"))
    assert rows(lanes) == [("h0.example", 2), ("h1.example", 6)]


TASKS = [(1, 0, "a", 0, HOST + "a/x", "a/x"), (1, 0, "a", 1, HOST + "a/y", "a/y"), (1, 1, "b", 0, HOST + "b/z", "b/z")]
TASK_SCHEMA = "root_id long, dir_pos int, directory string, file_pos int, file_url string, rel_path string"


def test_stored_files(spark, registered):
    tasks = spark.createDataFrame(TASKS, TASK_SCHEMA)
    listing = spark.createDataFrame([
        ("/m/one/a/", True, None, at(1)), ("/m/one/a/x", False, 3, at(1)), ("/m/one/b/z", False, 9, at(5)),
    ], "path string, is_dir boolean, size_bytes long, modified_at timestamp")
    served = spark.createDataFrame([
        (HOST + "a/x", 4, bytearray(b"abcd"), at(2)), (HOST + "b/z", None, bytearray(b"123456789"), at(2)),
    ], "file_url string, content_length long, payload binary, last_modified timestamp")
    held = inventory.scan_inventory(listing, registered)
    assert rows(inventory.size_mismatches(tasks, held, served)) == [(1, "a/x", HOST + "a/x", 3, 4)]
    assert rows(inventory.stale_mirror_files(tasks, listing, registered, served)) == [
        (1, "a/x", HOST + "a/x", at(1), at(2))]
    assert rows(inventory.mirror_progress_by_directory(tasks, held)) == [(1, "a", 2, 1, 1), (1, "b", 1, 1, 0)]


def test_log_reports(spark):
    texts = ["INFO - Downloaded: /m/x", "INFO - Skipping existing: /m/y", f"WARNING - Retry 1 failed for {HOST}z: reset",
             f"WARNING - Retry 2 failed for {HOST}z: reset", f"ERROR - Failed permanently: {HOST}z", "INFO - Downloaded: /m/y"]
    lines = [("/log/1", k + 1, f"2025-03-01 0{k}:00:00,000 - {text}") for k, text in enumerate(texts)]
    parsed = logs.parse_mirror_log(spark.createDataFrame(
        lines + [("/log/2", 1, "no record yet")], "log_path string, line_no long, line string"))
    records = logs.records_of(parsed)
    assert rows(logs.log_run_summary(parsed)) == [
        ("/log/1", at(0), at(5), 1, 2, 2, 1, 0, 0, 0), ("/log/2", None, None, 0, 0, 0, 0, 0, 0, 1)]
    assert rows(logs.log_failure_by_url(records)) == [(HOST + "z", 2, 1, at(2), at(4), 1)]
    assert rows(logs.log_path_history(records)) == [("/m/x", 1, 0, at(0), at(0)), ("/m/y", 1, 1, at(5), at(5))]
    assert rows(logs.lost_downloads(records, spark.createDataFrame([("/m/y",)], "path string"))) == [("/m/x", at(0), 1)]


@pytest.fixture(scope="module")
def run_ledger(spark):
    """Outcomes of a run: a skip, a download at the second attempt, a failure and an unsafe path."""
    made = [
        (1, 0, 0, HOST + "a/x", "a/x", "skipped", 0, None, None, at(1), []),
        (1, 0, 1, HOST + "a/y", "a/y", "downloaded", 2, 5, None, at(2), [(at(1), "reset")]),
        (1, 1, 0, HOST + "b/z", "b/z", "failed", 2, None, "http_503", at(4), [(at(2), "timeout"), (at(3), "http_503")]),
        (1, 2, 0, HOST + "../w", "../w", "error", 0, None, "unsafe", at(5), []),
    ]
    directory = F.when(F.col("dir_pos") == 2, "..").when(F.col("dir_pos") == 1, "b").otherwise("a")
    return spark.createDataFrame(made, LEDGER_SCHEMA).withColumn("directory", directory)


def test_failures_and_events(run_ledger):
    assert rows(ledger.isolate_failures(run_ledger)) == [
        (1, 1, "b", 0, HOST + "b/z", "b/z", "failed", 2, "http_503"),
        (1, 2, "..", 0, HOST + "../w", "../w", "error", 0, "unsafe")]
    assert rows(ledger.audit_events(run_ledger), "rel_path", "event", "attempt", "level", "ts", "error") == [
        ("../w", "error", 0, "ERROR", at(5), "unsafe"),
        ("a/x", "skipped", 0, "INFO", at(1), None),
        ("a/y", "attempt_failed", 1, "WARNING", at(1), "reset"),
        ("a/y", "downloaded", 2, "INFO", at(2), None),
        ("b/z", "attempt_failed", 1, "WARNING", at(2), "timeout"),
        ("b/z", "attempt_failed", 2, "WARNING", at(3), "http_503"),
        ("b/z", "failed", 2, "ERROR", at(4), "http_503")]


def test_failed_tasks_continue_the_request_count(spark, run_ledger, registered):
    """The host fails the first three requests; two were made by the earlier run."""
    served = spark.createDataFrame([(HOST + "b/z", None, bytearray(b"body"), ["timeout"] * 3)],
                                   "file_url string, content_length long, payload binary, faults array<string>")
    folder = tempfile.mkdtemp(prefix="run-again-")
    again = mirror.retry_failed_tasks(run_ledger, registered, ReplayFiles(served), Storage(f"{folder}/m"),
                                      f"{folder}/s", retry_delay=0.0)
    assert rows(again, "rel_path", "status", "attempts", "bytes") == [("b/z", "downloaded", 2, 4)]
    assert rows(spark.read.parquet(f"{folder}/s/ledger"), "directory") == [("b",)]
