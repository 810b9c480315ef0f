"""Jobs write the tables they promise: rejected roots and the log audit's
quarantine, next to their returned results."""

from __future__ import annotations

import glob
import os

from arcmirror.operators.logs import parse_mirror_log, quarantine_of
from arcmirror.plans import jobs
from arcmirror.session import checkpoint_dir


def _new_folders(spark, label, before):
    pattern = f"{checkpoint_dir(spark)}/arcmirror-runs/{label}-*"
    return sorted(set(glob.glob(pattern)) - before)


def test_rejected_roots_are_written(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    before = set(glob.glob(f"{checkpoint_dir(spark)}/arcmirror-runs/validate-roots-*"))
    checked = jobs.validate_roots_job(spark, tables)
    [folder] = _new_folders(spark, "validate-roots", before)
    rejected = spark.read.parquet(f"{folder}/rejected_roots")
    want = {(r.root_id, r.reason) for r in checked.where("NOT valid").collect()}
    assert {(r.root_id, r.reason) for r in rejected.collect()} == want


def test_log_quarantine_is_written(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    before = set(glob.glob(f"{checkpoint_dir(spark)}/arcmirror-runs/mirror-log-audit-*"))
    records = jobs.parse_mirror_log_job(spark, tables)
    [folder] = _new_folders(spark, "mirror-log-audit", before)
    stored = spark.read.parquet(f"{folder}/audit")
    quarantined = stored.where("kind = 'quarantine'").select("log_path", "line_no", "text").collect()
    parsed = parse_mirror_log(jobs.read_table(spark, tables, "mirror_log"))
    assert sorted(map(tuple, quarantined)) == sorted(
        map(tuple, quarantine_of(parsed).select("log_path", "line_no", "text").collect()))
    assert stored.where("kind = 'record'").count() == records.count()
