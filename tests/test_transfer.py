"""Transfers under injected faults, checked against what the scripts and
the hosted-file table predict, plus a byte-for-byte round trip over real
file:// URLs."""

from __future__ import annotations

import os
import sys
import tempfile
from collections import defaultdict

import pytest
from pyspark import cloudpickle

from arcmirror.operators import transfer
from arcmirror.operators.transfer import partition_count, transfer_files, transfer_with_retry
from arcmirror.plans import jobs
from arcmirror.plans.mirror import mirror_archive
from arcmirror.sources.openers import Answer, NoAnswer, UrlOpener, chunked
from arcmirror.sources.storage import Storage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_SCHEMA = ("root_id long, dir_pos int, file_pos int, file_url string, rel_path string, destination string, "
               "retries int, timeout_s int, num_workers int")


class _ScriptClient:
    def __init__(self, scripts, payloads):
        self.scripts, self.payloads = scripts, payloads

    def request(self, row, n, timeout):
        url = row["file_url"]
        script = self.scripts.get(url, [])
        action = script[n - 1] if n <= len(script) else "ok"
        body = self.payloads.get(url, b"")
        if action == "ok":
            return Answer(200, chunked(body, 8192), len(body))
        if action == "timeout":
            raise NoAnswer("timeout: no answer")
        if action.startswith("http_"):
            return Answer(int(action[5:]), iter([b"error page"]))
        if action == "reset":
            def broken():
                yield body[: len(body) // 2]
                raise ConnectionResetError("reset: connection reset by peer")
            return Answer(200, broken(), len(body))
        if action == "short":
            return Answer(200, chunked(body[: len(body) // 2]), len(body))
        raise AssertionError(action)


class ScriptedHost:
    """A made-up host for tests: each URL answers its n-th request with
    ``scripts[url][n-1]`` and serves ``payloads[url]`` after the script."""

    def __init__(self, scripts, payloads):
        self.scripts, self.payloads = scripts, payloads

    def prepare(self, requests, url_col="file_url"):
        return requests

    def client(self):
        return _ScriptClient(self.scripts, self.payloads)


@pytest.fixture()
def folder():
    path = tempfile.mkdtemp(prefix="run-transfer-")
    yield path


def _tasks(spark, folder, specs):
    rows = [(1, 0, i, url, rel, f"{folder}/mirror/{rel}", retries, 10, 4)
            for i, (url, rel, retries) in enumerate(specs)]
    return spark.createDataFrame(rows, TASK_SCHEMA)


def _ledger(df):
    return {r.rel_path: r for r in df.collect()}


def test_payload_sizes_round_trip(spark, folder):
    sizes = [0, 1, 8192, 8193, 5_000_000]
    payloads = {f"https://h/f{n}": os.urandom(n) for n in sizes}
    specs = [(f"https://h/f{n}", f"d/f{n}.bin", 3) for n in sizes]
    ledger = _ledger(transfer_files(_tasks(spark, folder, specs), ScriptedHost({}, payloads),
                                    Storage(), f"{folder}/ledger"))
    for n in sizes:
        row = ledger[f"d/f{n}.bin"]
        assert (row.status, row.attempts, row.bytes) == ("downloaded", 1, n)
        with open(f"{folder}/mirror/d/f{n}.bin", "rb") as fh:
            assert fh.read() == payloads[f"https://h/f{n}"]


def test_fault_scripts(spark, folder):
    body = b"x" * 20000
    scripts = {"https://h/a": ["timeout", "http_500", "ok"], "https://h/b": ["http_404"] * 9,
               "https://h/c": ["reset", "ok"], "https://h/d": ["short"] * 9, "https://h/e": ["http_503"]}
    payloads = {u: body for u in scripts}
    specs = [("https://h/a", "a.bin", 3), ("https://h/b", "b.bin", 3), ("https://h/c", "c.bin", 3),
             ("https://h/d", "d.bin", 3), ("https://h/e", "e.bin", 0)]
    ledger = _ledger(transfer_with_retry(_tasks(spark, folder, specs), ScriptedHost(scripts, payloads),
                                         Storage(), f"{folder}/ledger", retry_delay=0.2))
    expect = {"a.bin": ("downloaded", 3, 2), "b.bin": ("failed", 3, 3), "c.bin": ("downloaded", 2, 1),
              "d.bin": ("failed", 3, 3), "e.bin": ("failed", 0, 0)}
    for rel, (status, attempts, failures) in expect.items():
        row = ledger[rel]
        assert (row.status, row.attempts, len(row.failures)) == (status, attempts, failures), rel
        assert (row.error is None) == (status == "downloaded")
    times = [f.ts for f in ledger["b.bin"].failures]
    assert all((b - a).total_seconds() >= 0.2 for a, b in zip(times, times[1:]))
    assert sorted(os.listdir(f"{folder}/mirror")) == ["a.bin", "c.bin"]  # no partial or temporary files


def test_requests_are_numbered_per_url_across_tasks(spark, folder):
    scripts = {"https://h/s": ["timeout", "ok", "http_500", "ok"]}
    specs = [("https://h/s", "one.bin", 3), ("https://h/s", "two.bin", 3), ("https://h/s", "three.bin", 3)]
    for parts in (1, 5):
        out = f"{folder}/p{parts}"
        tasks = _tasks(spark, out, specs)
        ledger = _ledger(transfer_with_retry(tasks, ScriptedHost(scripts, {"https://h/s": b"s"}), Storage(),
                                             f"{out}/ledger", retry_delay=0.0, partitions=parts))
        assert [ledger[r].attempts for r in ("one.bin", "two.bin", "three.bin")] == [2, 2, 1]


def test_present_destination_is_skipped(spark, folder):
    os.makedirs(f"{folder}/mirror/d/dir.bin")
    with open(f"{folder}/mirror/d/stale.bin", "wb") as fh:
        fh.write(b"")
    specs = [("https://h/x", "d/stale.bin", 3), ("https://h/y", "d/dir.bin", 3)]
    ledger = _ledger(transfer_with_retry(_tasks(spark, folder, specs), ScriptedHost({}, {}), Storage(),
                                         f"{folder}/ledger", retry_delay=0.0))
    assert {r: (x.status, x.attempts) for r, x in ledger.items()} == {
        "d/stale.bin": ("skipped", 0), "d/dir.bin": ("skipped", 0)}
    assert os.path.getsize(f"{folder}/mirror/d/stale.bin") == 0


def predicted_outcomes(pending_rows, served_rows, budget_of):
    """Brute force: replay each URL's fault list over its tasks in discovery order."""
    served = {r["file_url"]: r for r in served_rows}
    counters = defaultdict(int)
    outcome = {}
    for task in sorted(pending_rows, key=lambda t: (t["file_url"], t["root_id"], t["dir_pos"], t["file_pos"])):
        host = served.get(task["file_url"])
        budget = budget_of(task)
        status, attempts = "failed", budget
        for attempt in range(1, budget + 1):
            counters[task["file_url"]] += 1
            n = counters[task["file_url"]]
            if host is None or n <= len(host["faults"]):
                continue
            payload = host["payload"]
            if payload is not None and host["content_length"] in (None, len(payload)):
                status, attempts = "downloaded", attempt
                break
        outcome[(task["root_id"], task["dir_pos"], task["file_pos"])] = (status, attempts)
    return outcome


def test_replayed_transfers_match_brute_force(spark, folder):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    pending = jobs._pending_with_settings(spark, tables)
    served = jobs.read_table(spark, tables, "served_files")
    from arcmirror.sources.openers import ReplayFiles
    ledger = transfer_with_retry(pending, ReplayFiles(served), Storage(f"{folder}/mount"), f"{folder}/ledger",
                                 retry_delay=0.0)
    got = {(r.root_id, r.dir_pos, r.file_pos): (r.status, r.attempts) for r in ledger.collect()}
    want = predicted_outcomes([r.asDict() for r in pending.collect()],
                              [r.asDict() for r in served.select("file_url", "content_length", "payload",
                                                                 "faults").collect()],
                              lambda t: t["retries"])
    assert got == want


def _write_archive(root, orders_bytes):
    os.makedirs(f"{root}/2024-01")
    os.makedirs(f"{root}/2024-02")
    with open(f"{root}/index.html", "w") as fh:
        fh.write('<html><a href="../">up</a><a href="2024-01/">1</a><a href="2024-02/">2</a>'
                 '<a href="compounds_root.parquet">r</a></html>')
    for month in ("2024-01", "2024-02"):
        with open(f"{root}/{month}/index.html", "w") as fh:
            fh.write(f'<a href="compounds_{month}.parquet">f</a><a href="other.parquet">o</a>'
                     f'<a href="compounds_{month}.parquet.md5">m</a>')
        with open(f"{root}/{month}/compounds_{month}.parquet", "wb") as fh:
            fh.write(orders_bytes)


def test_file_url_mirror_round_trip(spark, folder):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001/orders.parquet"
    with open(source, "rb") as fh:
        orders_bytes = fh.read()
    _write_archive(f"{folder}/archive", orders_bytes)
    roots = spark.createDataFrame(
        [(1, f"file://{folder}/archive/", "compounds", f"{folder}/mirror", 2, 10, 3)],
        "root_id long, base_url string, file_filter string, download_dir string, num_workers int, "
        "timeout_s int, retries int")
    state = f"{folder}/state"
    first = mirror_archive(roots, UrlOpener(), UrlOpener(), Storage(), state, retry_delay=0.0)
    assert sorted((r.rel_path, r.status) for r in first.collect()) == [
        ("2024-01/compounds_2024-01.parquet", "downloaded"), ("2024-02/compounds_2024-02.parquet", "downloaded")]
    copy = spark.read.parquet(f"{folder}/mirror/2024-01/compounds_2024-01.parquet")
    assert sorted(copy.collect()) == sorted(spark.read.parquet(source).collect())
    with open(f"{folder}/mirror/2024-02/compounds_2024-02.parquet", "rb") as fh:
        assert fh.read() == orders_bytes
    second = mirror_archive(roots, UrlOpener(), UrlOpener(), Storage(), state, retry_delay=0.0)
    assert {r.status for r in second.collect()} == {"skipped"}


def test_rerun_copies_nothing_new(spark, folder):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    from arcmirror.sources.openers import ReplayFiles, ReplayPages
    pages, served, listing = (jobs.read_table(spark, tables, n) for n in ("index_pages", "served_files",
                                                                           "mirror_listing"))
    roots = jobs.read_table(spark, tables, "archive_roots")
    storage = Storage(f"{folder}/mount")
    first = mirror_archive(roots, ReplayPages(pages), ReplayFiles(served), storage, f"{folder}/state",
                           listing=listing, retry_delay=0.0)
    done = {(r.root_id, r.dir_pos, r.file_pos) for r in first.collect() if r.status == "downloaded"}
    assert done
    keys = [(r.root_id, r.dir_pos, r.file_pos) for r in first.collect()]
    assert len(keys) == len(set(keys))
    second = mirror_archive(roots, ReplayPages(pages), ReplayFiles(served), storage, f"{folder}/state",
                            listing=listing, retry_delay=0.0)
    again = {(r.root_id, r.dir_pos, r.file_pos): r.status for r in second.collect()}
    assert all(again[k] == "skipped" for k in done)


def test_host_load_adds_up_to_the_ledger(spark, folder):
    from arcmirror.operators.ledger import host_request_load, ledger_summary
    from arcmirror.sources.openers import ReplayFiles, ReplayPages
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    pages, served, listing, roots = (jobs.read_table(spark, tables, n) for n in
                                     ("index_pages", "served_files", "mirror_listing", "archive_roots"))
    ledger = mirror_archive(roots, ReplayPages(pages), ReplayFiles(served), Storage(f"{folder}/mount"),
                            f"{folder}/state", listing=listing, retry_delay=0.0)
    load = host_request_load(ledger).collect()
    summary = ledger_summary(ledger).collect()
    assert sum(r.tasks for r in load) == ledger.count()
    assert sum(r.requests for r in load) == sum(r.attempts for r in summary)
    assert sum(r.failed_attempts for r in load) == sum(r.failed_attempts for r in summary)
    assert sum(r.bytes for r in load) == sum(r.bytes for r in summary)
    assert all(r.host == r.host.lower() and r.requests >= r.downloaded for r in load)


def test_live_listing_covers_nested_folders(spark, folder):
    from arcmirror.sources.storage import storage_listing
    for rel in ("a/x.bin", "a/b/y.bin", "c/.tmp.part", "top.bin"):
        os.makedirs(os.path.dirname(f"{folder}/m/{rel}") or f"{folder}/m", exist_ok=True)
        with open(f"{folder}/m/{rel}", "wb") as fh:
            fh.write(b"12345")
    os.makedirs(f"{folder}/m/empty")
    folders = spark.createDataFrame([(f"{folder}/m",), (f"{folder}/missing/",)], "folder string")
    got = {(r.path, r.is_dir, r.size_bytes) for r in storage_listing(folders, Storage()).collect()}
    base = f"{folder}/m/"
    assert got == {(base + "a/", True, None), (base + "a/b/", True, None), (base + "c/", True, None),
                   (base + "empty/", True, None), (base + "a/x.bin", False, 5), (base + "a/b/y.bin", False, 5),
                   (base + "c/.tmp.part", False, 5), (base + "top.bin", False, 5)}


def test_a_lane_forgets_finished_urls():
    """Rows arrive by URL; only the newest URL and those in progress are remembered."""
    lane = transfer._Lane(None, None, 0.0, None)
    lane._push = lambda *_: None
    for k in range(100):
        lane.add({"file_url": f"u{k}"})
        lane.counters[f"u{k}"] = 1
        if k % 10:
            lane.active.pop(f"u{k}")
            lane._forget(f"u{k}")
    assert sorted(lane.counters) == sorted({f"u{k}" for k in range(0, 100, 10)} | {"u99"})


def test_unmounted_folders_are_listed_level_by_level(tmp_path):
    for name in ("a/b/c/x", "a/y", "z"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"12")
    found = {(path.removeprefix(f"{tmp_path}/"), is_dir, size) for path, is_dir, size, _ in Storage().list_tree(str(tmp_path))}
    assert found == {("a/", True, None), ("a/b/", True, None), ("a/b/c/", True, None), ("a/b/c/x", False, 2), ("a/y", False, 2), ("z", False, 2)}
    assert len(list(Storage().list_tree(str(tmp_path), recursive=False))) == 2
    assert not list(Storage().list_tree(f"{tmp_path}/absent"))


def test_few_requests_share_partitions_and_their_pauses(spark, folder):
    specs = [(f"https://host-{i}.example/f", f"d/f{i}", 2) for i in range(100)]
    host = ScriptedHost({url: ["timeout"] for url, _, _ in specs}, {url: b"x" for url, _, _ in specs})
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        ledger = transfer_with_retry(_tasks(spark, folder, specs), host, Storage(), f"{folder}/ledger", retry_delay=0.5)
    finally:
        spark.conf.set(key, before)
    assert [(r.status, r.attempts) for r in ledger.collect()] == [("downloaded", 2)] * 100
    assert len([name for name in os.listdir(f"{folder}/ledger") if name.endswith(".parquet")]) <= spark.sparkContext.defaultParallelism


def test_partitions_grow_slower_than_their_pauses_cost():
    assert partition_count(100, cores=12, most=200) == 12
    assert partition_count(280_000, cores=12, most=200) == 14
    assert partition_count(10**9, cores=12, most=200) == 200
