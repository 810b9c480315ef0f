"""Whole mirror runs over the stored tables, replayed: ledger shape, the
single-root run with its cap of four, and resuming after a stop."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from arcmirror.plans import jobs
from arcmirror.plans.mirror import mirror_archive, mirror_single_root, resume_mirror
from arcmirror.sources.openers import ReplayFiles, ReplayPages
from arcmirror.sources.storage import Storage


@pytest.fixture(scope="module")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/odd"


def _inputs(spark, tables):
    names = ("archive_roots", "index_pages", "served_files", "mirror_listing")
    roots, pages, served, listing = (jobs.read_table(spark, tables, n) for n in names)
    return roots, ReplayPages(pages), ReplayFiles(served), listing, served


def _payloads(served):
    return {r.file_url: r.payload for r in served.where(F.col("payload").isNotNull())
            .select("file_url", "payload").collect()}


def test_one_ledger_row_per_capped_task(spark, tables):
    roots, page_host, file_host, listing, _ = _inputs(spark, tables)
    folder = tempfile.mkdtemp(prefix="run-mirror-")
    ledger = mirror_archive(roots, page_host, file_host, Storage(f"{folder}/m"), f"{folder}/s",
                            listing=listing, retry_delay=0.0)
    crawled = jobs.crawl_manifest_job(spark, tables)
    valid = jobs.validate_roots_job(spark, tables).where("valid").select("root_id")
    expected = crawled.join(valid, "root_id", "left_semi")
    keys = [(r.root_id, r.dir_pos, r.file_pos) for r in ledger.collect()]
    assert len(keys) == len(set(keys)) == expected.count()
    assert {r.status for r in ledger.collect()} <= {"downloaded", "failed", "skipped", "error"}
    capped = mirror_archive(roots, page_host, file_host, Storage(f"{folder}/m2"), f"{folder}/s2",
                            listing=listing, max_files=4, retry_delay=0.0)
    first4 = [tuple(r) for r in expected.orderBy("root_id", "dir_pos", "file_pos").limit(4)
              .select("root_id", "dir_pos", "file_pos").collect()]
    assert sorted((r.root_id, r.dir_pos, r.file_pos) for r in capped.collect()) == first4


def test_single_root_run_and_rerun(spark, tables):
    roots, page_host, file_host, listing, served = _inputs(spark, tables)
    checked = {r.root_id: r.valid for r in jobs.validate_roots_job(spark, tables).collect()}
    bad = [k for k, v in checked.items() if not v]
    good = sorted(k for k, v in checked.items() if v)
    folder = tempfile.mkdtemp(prefix="run-single-")
    if bad:
        empty = mirror_single_root(roots, bad[0], page_host, file_host, Storage(f"{folder}/bad"),
                                   f"{folder}/bad-state", listing=listing, retry_delay=0.0)
        assert empty.count() == 0 and not os.path.exists(f"{folder}/bad-state")
    payloads = _payloads(served)
    for root_id in good[:2]:
        storage = Storage(f"{folder}/m{root_id}")
        first = mirror_single_root(roots, root_id, page_host, file_host, storage, f"{folder}/s{root_id}",
                                   listing=listing, retry_delay=0.0).collect()
        assert len(first) <= 4
        second = mirror_single_root(roots, root_id, page_host, file_host, storage, f"{folder}/s{root_id}",
                                    listing=listing, retry_delay=0.0).collect()
        assert {(r.dir_pos, r.file_pos) for r in second} == {(r.dir_pos, r.file_pos) for r in first}
        copied = {(r.dir_pos, r.file_pos) for r in first if r.status == "downloaded"}
        assert all(r.status == "skipped" for r in second if (r.dir_pos, r.file_pos) in copied)
        for r in first:
            if r.status == "downloaded":
                assert r.bytes == len(payloads[r.file_url])


def test_resume_completes_the_stopped_run(spark, tables):
    roots, page_host, file_host, listing, served = _inputs(spark, tables)
    folder = tempfile.mkdtemp(prefix="run-resume-")
    storage = Storage(f"{folder}/m")
    second = resume_mirror(roots, page_host, file_host, storage, f"{folder}/s", listing=listing,
                           stop_after=1, retry_delay=0.0).collect()
    assert any(r.status == "skipped" for r in second)
    whole = mirror_archive(roots, page_host, file_host, Storage(f"{folder}/w"), f"{folder}/ws",
                           listing=listing, retry_delay=0.0).collect()
    payloads = _payloads(served)
    filled = {r.rel_path: r for r in whole if r.status == "downloaded"}
    roots_dirs = {r.root_id: r.download_dir for r in roots.collect()}
    for rel, row in filled.items():
        target = storage.local_path(roots_dirs[row.root_id].rstrip("/") + "/" + rel)
        with open(target, "rb") as fh:
            assert fh.read() == payloads[row.file_url]
    for dirpath, _, files in os.walk(f"{folder}/m"):
        for name in files:
            path = os.path.join(dirpath, name)
            if not name.startswith("."):
                assert os.path.getsize(path) in {len(p) for p in payloads.values()}
