"""Repairing, checking and pruning a small made-up mirror."""

from __future__ import annotations

import hashlib
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from arcmirror.operators import inventory, log_ledger, logs
from arcmirror.operators.planning import plan_manifest
from arcmirror.plans import mirror
from arcmirror.sources.openers import ReplayFiles
from arcmirror.sources.storage import Storage, storage_listing

HOST = "https://data.example/"
ROOTS = "root_id long, base_url string, num_workers int, download_dir string, file_filter string, timeout_s int, retries int"
NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def roots(spark):
    return spark.createDataFrame([(1, HOST, 2, "/m", "", 5, 2)], ROOTS)


def test_repair_replaces_bad_copies_only(spark, roots):
    """Files: stored bytes, served bytes, the host's time, and its faults."""
    files = {
        "good": (b"good", b"good", NOON.replace(hour=1), []), "short": (b"sho", b"short", NOON.replace(hour=1), ["reset"]),
        "empty": (b"", b"full", NOON.replace(hour=1), []), "stale": (b"old", b"new", NOON.replace(hour=13), []),
        "down": (b"kept", b"never arrives", NOON.replace(hour=1), ["http_503"] * 9), "gone": (b"x", None, NOON, []),
        "none": (b"", b"", NOON.replace(hour=1), []),
    }
    folder = tempfile.mkdtemp(prefix="run-repair-")
    storage = Storage(f"{folder}/mirror")
    for name, (old, *_) in files.items():
        storage.write_atomic(f"/m/a/{name}", [old], None)
        os.utime(storage.local_path(f"/m/a/{name}"), (NOON.timestamp(),) * 2)
    tasks = plan_manifest(spark.createDataFrame([(1, 0, "a", k, f"{HOST}a/{name}") for k, name in enumerate(files)],
                                                "root_id long, dir_pos int, directory string, file_pos int, file_url string").join(roots, "root_id"))
    served = spark.createDataFrame([(f"{HOST}a/{name}", None, body and bytearray(body), at, faults) for name, (_, body, at, faults) in files.items()],
                                   "file_url string, content_length long, payload binary, last_modified timestamp, faults array<string>")

    def repair():
        listing = storage_listing(spark.createDataFrame([("/m",)], "folder string"), storage)
        return mirror.repair_mirror(tasks, roots, listing, inventory.hosted_files(served), ReplayFiles(served), storage, f"{folder}/state", retry_delay=0.0)

    first = repair()
    assert rows(first.select("rel_path", "reason", "status", "attempts", "bytes")) == [
        ("a/down", "size", "failed", 2, None), ("a/empty", "size", "downloaded", 1, 4),
        ("a/short", "size", "downloaded", 2, 5), ("a/stale", "stale", "downloaded", 1, 3)]
    assert first.where("error is not null").select("rel_path").collect() == [("a/down",)]
    stored = {name: open(storage.local_path(f"/m/a/{name}"), "rb").read() for name in files}
    assert stored == {"good": b"good", "short": b"short", "empty": b"full", "stale": b"new", "down": b"kept", "gone": b"x", "none": b""}
    assert rows(repair().select("rel_path", "status")) == [("a/down", "failed")]
    assert spark.read.parquet(f"{folder}/state/ledger").count() == 5


def test_checksums_describe_the_stored_files(spark, roots):
    folder = tempfile.mkdtemp(prefix="run-checksums-")
    storage = Storage(f"{folder}/mirror")
    bodies = {"a/x": b"body", "a/copy": b"body", "b/empty": b"", "b/long": b"0123456789" * 300_000}
    for name, body in bodies.items():
        storage.write_atomic(f"/m/{name}", [body], None)
    ledger = spark.createDataFrame([(1, name, HOST + name, "downloaded") for name in bodies] + [(1, "b/absent", HOST, "failed"), (1, "b/kept", HOST, "skipped")],
                                   "root_id long, rel_path string, file_url string, status string")
    want = sorted((1, name, HOST + name, len(body), hashlib.sha256(body).hexdigest()) for name, body in bodies.items())
    assert rows(mirror.mirror_checksums(ledger, roots, storage, f"{folder}/state")) == want
    assert spark.read.parquet(f"{folder}/state/checksums").count() == len(want)


def test_only_files_that_a_newer_listing_lacks_are_withdrawn(spark, roots):
    def page(k, url, hour, status, *names):
        return k, url, NOON.replace(hour=hour), status, "".join(f'<a href="{n}">n</a>' for n in names), None
    pages = spark.createDataFrame([
        page(1, HOST, 1, 200, "a/", "b/", "c/", "d/", "../"), page(2, HOST + "a/", 14, 200, "x/kept.parquet", "other.txt"),
        page(3, HOST + "b/", 10, 200, "z.parquet"), page(4, HOST + "c/", 14, 503, "error"), page(5, HOST + "d/", 14, 200),
    ], "page_id long, url string, fetched_at timestamp, http_status int, html string, fetch_error string")
    names = ["a/kept.parquet", "a/gone.parquet", "a/gone.txt", "a/.part.parquet", "a/deep/gone.parquet", "b/gone.parquet", "c/gone.parquet", "d/gone.parquet", "e/gone.parquet"]
    listing = spark.createDataFrame([(f"/m/{n}", False, 3, NOON) for n in names + names[:2]] + [("/m/a/dir.parquet", True, None, NOON)],
                                    "path string, is_dir boolean, size_bytes long, modified_at timestamp")
    assert rows(inventory.withdrawn_files(roots, pages, listing)) == [("/m/a/gone.parquet", 3)]


def test_failed_attempts_belong_to_the_next_end_of_their_url(spark):
    x, y = HOST + "a/x", HOST + "a/y"
    messages = [f"Retry 1 failed for {x}: timeout", f"Retry 1 failed for {y}: reset", f"Retry 2 failed for {x}: http_503", "Downloaded: /m/a/x",
                f"Failed permanently: {y}", "Skipping existing: /m/a/x", f"Retry 1 failed for {x}: late", "Skipping existing: /m/unplanned", "Failed permanently: other"]
    lines = [("log", k, f"2025-03-01 00:00:{k:02},000 - INFO - {text}") for k, text in enumerate(messages)]
    lines += [("second", 1, lines[3][2]), lines[0]]
    records = logs.records_of(logs.parse_mirror_log(spark.createDataFrame(lines, "log_path string, line_no long, line string")))
    tasks = spark.createDataFrame([(1, 0, 0, x, "/m/a/x"), (1, 0, 1, y, "/m/a/y"), (2, 0, 0, x, "/n/a/x")],
                                  "root_id long, dir_pos int, file_pos int, file_url string, destination string")
    found = log_ledger.ledger_from_logs(records, tasks).withColumn("finished_at", F.second("finished_at"))
    assert rows(found) == sorted([
        ("log", 3, "downloaded", x, "/m/a/x", 3, 3, ["timeout", "http_503"]), ("log", 4, "failed", y, "/m/a/y", 1, 4, ["reset"]),
        ("log", 5, "skipped", x, "/m/a/x", 0, 5, []), ("log", 7, "skipped", None, "/m/unplanned", 0, 7, []),
        ("log", 8, "failed", "other", None, 0, 8, []), ("second", 1, "downloaded", x, "/m/a/x", 1, 3, [])], key=repr)
