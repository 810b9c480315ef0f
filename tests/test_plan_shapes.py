"""Plan checks: pure operators stay in the JVM, scans read only the columns
they need, and the busiest root cannot skew the inventory join."""

from __future__ import annotations

import os

from arcmirror.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("MapInArrow", "PythonMapInArrow", "ArrowEvalPython", "BatchEvalPython", "PythonUDF")


def test_pure_jobs_have_no_python_stage(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for job in (jobs.extract_links_job, jobs.list_directories_job, jobs.list_files_job,
                jobs.plan_destinations_job, jobs.limit_tasks_job, jobs.skip_existing_job,
                jobs.pending_transfers_job, jobs.parse_mirror_log_job, jobs.listing_changes_job):
        plan = _plan(job(spark, tables))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_scans_are_pruned(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    plan = _plan(jobs.latest_page_snapshots_job(spark, tables))
    assert "content_type" not in plan and "fetch_error" not in plan
    plan = _plan(jobs.validate_roots_job(spark, tables))
    assert "registered_at" not in plan


def test_roots_are_broadcast_in_inventory_join(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    plan = _plan(jobs.scan_inventory_job(spark, tables))
    assert "BroadcastHashJoin" in plan


def test_results_ignore_partitioning(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(map(tuple, job(spark, tables).collect()), key=repr)
                            for job in (jobs.pending_transfers_job, jobs.listing_changes_job,
                                        jobs.log_run_summary_job, jobs.fetch_pages_job)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_fetch_filter_reaches_the_scan(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    from arcmirror.operators.manifest import manifest_from_snapshots
    roots, pages = (jobs.read_table(spark, tables, n) for n in ("archive_roots", "index_pages"))
    plan = _plan(manifest_from_snapshots(roots, pages))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200), IsNotNull(html)]" in plan
