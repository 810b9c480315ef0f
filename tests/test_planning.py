"""Planning and inventory rules on small tables built here."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from arcmirror.operators.inventory import (inventory_reconcile, leftover_temp_files, scan_inventory,
                                           skip_existing)
from arcmirror.operators.manifest import manifest_with_settings
from arcmirror.operators.planning import (destination_conflicts, limit_tasks, pending_transfers,
                                          plan_manifest, unsafe_destinations)

ROOT_SCHEMA = ("root_id long, base_url string, file_filter string, download_dir string, num_workers int, "
               "timeout_s int, retries int, registered_at timestamp")
TS = datetime(2025, 1, 1)


def roots(spark, rows):
    return spark.createDataFrame([(*r, 8, 10, 3, TS) for r in rows], ROOT_SCHEMA)


def pages(spark, listing: dict[str, list[str]]):
    rows = [(url, "".join(f'<a href="{h}">x</a>' for h in hrefs)) for url, hrefs in listing.items()]
    from arcmirror.functions.html import page_hrefs
    return spark.createDataFrame(rows, "url string, html string").select("url", page_hrefs(F.col("html")).alias("hrefs"))


def plan(spark, root_rows, listing):
    return plan_manifest(manifest_with_settings(roots(spark, root_rows), pages(spark, listing)))


def test_cap_follows_discovery_order(spark):
    listing = {"https://h/": ["b/", "a/"],
               "https://h/b/": ["x1.parquet", "x2.parquet", "x3.parquet"],
               "https://h/a/": ["x1.parquet", "x2.parquet", "x3.parquet"]}
    tasks = plan(spark, [(1, "https://h/", "x", "/m")], listing)
    capped = [r.rel_path for r in limit_tasks(tasks, 4).orderBy("dir_pos", "file_pos").collect()]
    assert capped == ["b/x1.parquet", "b/x2.parquet", "b/x3.parquet", "a/x1.parquet"]
    assert limit_tasks(tasks, 0).count() == 0
    assert limit_tasks(tasks, None).count() == 6


def test_repeated_links_use_cap_slots(spark):
    listing = {"https://h/": ["d/"], "https://h/d/": ["f1.parquet", "f1.parquet", "f2.parquet", "f3.parquet",
                                                     "f4.parquet"]}
    tasks = plan(spark, [(1, "https://h/", "f", "/m")], listing)
    got = [r.file_name for r in limit_tasks(tasks, 4).orderBy("file_pos").collect()]
    assert got == ["f1.parquet", "f1.parquet", "f2.parquet", "f3.parquet"]


def test_names_paths_and_destinations(spark):
    listing = {"https://h/": ["d/", "/"], "https://h/d/": ["sub/c.parquet", "c%20x.parquet"],
               "https://h//": ["top.parquet"]}
    tasks = plan(spark, [(1, "https://h/", "", "hdfs:///m/"), (2, "https://h/", "", "hdfs:///n")], listing)
    got = {(r.root_id, r.rel_path, r.destination) for r in tasks.collect()}
    assert (1, "d/c.parquet", "hdfs:///m/d/c.parquet") in got
    assert (1, "d/c%20x.parquet", "hdfs:///m/d/c%20x.parquet") in got
    assert (2, "top.parquet", "hdfs:///n/top.parquet") in got


def test_unsafe_paths(spark):
    listing = {"https://h/": ["../../", "a..b/", "ok/"],
               "https://h/../../": ["f.parquet"], "https://h/a..b/": ["f.parquet"], "https://h/ok/": ["f.parquet"]}
    tasks = plan(spark, [(1, "https://h/", "f", "/m")], listing)
    assert [r.rel_path for r in unsafe_destinations(tasks).collect()] == ["../../f.parquet"]


def test_conflicts_same_and_other_root(spark):
    listing = {"https://h/": ["d/"], "https://h/d/": ["f.parquet", "x/f.parquet"]}
    tasks = plan(spark, [(1, "https://h/", "f", "/m"), (2, "https://h/", "f", "/m")], listing)
    got = {(r.root_id, r.file_pos): (r.winner, r.resolution) for r in destination_conflicts(tasks).collect()}
    assert got == {(1, 0): (True, "transfer"), (1, 1): (False, "skipped"),
                   (2, 0): (False, "error"), (2, 1): (False, "error")}
    pending = pending_transfers(tasks, spark.createDataFrame([], "root_id long, rel_path string"))
    assert [(r.root_id, r.file_pos) for r in pending.collect()] == [(1, 0)]


def _listing(spark, rows):
    return spark.createDataFrame([(p, d, s, TS) for p, d, s in rows],
                                 "path string, is_dir boolean, size_bytes long, modified_at timestamp")


def test_inventory_scan_and_checks(spark):
    listing = _listing(spark, [
        ("hdfs:///m/d/", True, None), ("hdfs:///m/d", True, None), ("hdfs:///m/d/f.parquet", False, 0),
        ("hdfs:///m/d/.f.parquet.tmp", False, 5), ("hdfs:///m/d/_SUCCESS", False, 0),
        ("hdfs:///m/d/f.parquet", False, 0), ("hdfs:///m", True, None), ("hdfs:///mm/x", False, 1),
        ("hdfs:///m/old.parquet", False, 9)])
    r = roots(spark, [(1, "https://h/", "f", "hdfs:///m"), (2, "https://h/", "f", "hdfs:///m/")])
    inv = scan_inventory(listing, r)
    got = {(x.root_id, x.rel_path): (x.is_dir, x.size_bytes) for x in inv.collect()}
    for root in (1, 2):
        assert got[(root, "d")] == (True, None)
        assert got[(root, "d/f.parquet")] == (False, 0)
        assert got[(root, "d/.f.parquet.tmp")] == (False, 5)
        assert got[(root, "d/_SUCCESS")] == (False, 0)
    assert not any(k[1].startswith("x") or k[1] == "" for k in got)
    temps = {(x.root_id, x.rel_path) for x in leftover_temp_files(inv).collect()}
    assert temps == {(1, "d/.f.parquet.tmp"), (2, "d/.f.parquet.tmp")}
    listing_pages = {"https://h/": ["d/"], "https://h/d/": ["f.parquet", "g.parquet"]}
    tasks = plan(spark, [(1, "https://h/", "", "hdfs:///m")], listing_pages)
    kept = skip_existing(tasks, inv)
    assert [x.rel_path for x in kept.collect()] == ["d/g.parquet"]
    assert skip_existing(kept, inv).count() == 1
    states = {(x.rel_path, x.state, x.tasks) for x in inventory_reconcile(tasks, inv).where("root_id = 1").collect()}
    assert ("d/f.parquet", "present", 1) in states and ("d/g.parquet", "missing", 1) in states
    assert ("old.parquet", "orphan", 0) in states and not any(s[0] == "d" for s in states)
