"""Streams fed out of order, with repeated rows, and stopped and restarted
from their checkpoint, end equal to the batch jobs over the whole table."""

from __future__ import annotations

import os
import random
import tempfile

import pyarrow.parquet as pq

from arcmirror.operators.logs import RECORD_COLUMNS, parse_mirror_log, quarantine_of, records_of
from arcmirror.operators.manifest import manifest_from_snapshots
from arcmirror.operators.planning import PLAN_COLUMNS, pending_transfers, planned_tasks
from arcmirror.operators.inventory import scan_inventory
from arcmirror.plans import jobs
from arcmirror.streaming.logs import stream_log_audit
from arcmirror.streaming.manifest import stream_manifest, stream_pending_transfers, table_stream


def _split(table_path: str, out_dir: str, parts: int, seed: int) -> list[str]:
    """Write the table's rows as ``parts`` files in shuffled order, with some
    rows repeated in a later file."""
    table = pq.read_table(table_path)
    order = list(range(table.num_rows))
    rng = random.Random(seed)
    rng.shuffle(order)
    order += rng.sample(order, max(1, len(order) // 20))
    size = -(-len(order) // parts)
    names = []
    for i in range(parts):
        chunk = order[i * size:(i + 1) * size]
        name = f"{out_dir}/part-{i:03d}.parquet"
        pq.write_table(table.take(chunk), name)
        names.append(name)
    return names


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _staged(spark, table_path, parts, run):
    base = tempfile.mkdtemp(prefix="run-stream-")
    staging, source = f"{base}/staging", f"{base}/source"
    os.makedirs(staging)
    os.makedirs(source)
    names = _split(table_path, staging, parts, seed=7)

    def release(upto):
        for name in names[:upto]:
            target = f"{source}/{os.path.basename(name)}"
            if not os.path.exists(target):
                os.link(name, target)

    release(parts // 2)
    run(table_stream(spark, source, "part-*.parquet"), f"{base}/state")
    release(parts)
    return run(table_stream(spark, source, "part-*.parquet"), f"{base}/state")


def test_manifest_stream_restarts_to_batch_result(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    roots = jobs.read_table(spark, tables, "archive_roots")
    final = _staged(spark, f"{tables}/index_pages.parquet", 6,
                    lambda stream, state: stream_manifest(spark, stream, roots, state))
    batch = manifest_from_snapshots(roots, jobs.read_table(spark, tables, "index_pages"))
    cols = ["root_id", "dir_pos", "directory", "file_pos", "file_url"]
    assert _rows(final, cols) == _rows(batch, cols)


def test_pending_stream_restarts_to_batch_result(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    roots, listing = (jobs.read_table(spark, tables, n) for n in ("archive_roots", "mirror_listing"))
    final = _staged(spark, f"{tables}/index_pages.parquet", 5,
                    lambda stream, state: stream_pending_transfers(spark, stream, roots, listing, state))
    batch = pending_transfers(planned_tasks(roots, jobs.read_table(spark, tables, "index_pages")),
                              scan_inventory(listing, roots))
    assert _rows(final, PLAN_COLUMNS) == _rows(batch, PLAN_COLUMNS)


def test_log_audit_stream_restarts_to_batch_result(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/odd"
    final = _staged(spark, f"{tables}/mirror_log.parquet", 6,
                    lambda stream, state: stream_log_audit(spark, stream, state))
    parsed = parse_mirror_log(jobs.read_table(spark, tables, "mirror_log"))
    assert _rows(final[0], RECORD_COLUMNS) == _rows(records_of(parsed), RECORD_COLUMNS)
    qcols = ["log_path", "line_no", "text"]
    assert _rows(final[1], qcols) == _rows(quarantine_of(parsed), qcols)


def test_mirror_stream_restart_copies_each_file_once(spark):
    from arcmirror.sources.openers import ReplayFiles
    from arcmirror.sources.storage import Storage
    from arcmirror.streaming.mirror import stream_mirror
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    roots, listing, served = (jobs.read_table(spark, tables, n)
                              for n in ("archive_roots", "mirror_listing", "served_files"))
    mount = tempfile.mkdtemp(prefix="run-stream-mirror-")
    final = _staged(spark, f"{tables}/index_pages.parquet", 4,
                    lambda stream, state: stream_mirror(spark, stream, roots, ReplayFiles(served),
                                                        Storage(mount), state, listing=listing,
                                                        retry_delay=0.0))
    downloaded = [(r.root_id, r.rel_path) for r in final.collect() if r.status == "downloaded"]
    assert downloaded and len(downloaded) == len(set(downloaded))
    pending = pending_transfers(planned_tasks(roots, jobs.read_table(spark, tables, "index_pages")),
                                scan_inventory(listing, roots))
    planned = {r.destination for r in pending.collect()}
    copied = {r.destination for r in final.join(pending, ["root_id", "dir_pos", "file_pos"])
              .where("status = 'downloaded'").select("destination").collect()}
    assert copied <= planned
    statuses = {r.status for r in final.collect()}
    assert statuses <= {"downloaded", "failed", "skipped"}


def _small_files(spark, tables: dict[str, str]) -> str:
    """A folder of tables, given as SQL over made-up rows ``id``, each in six small files."""
    base = tempfile.mkdtemp(prefix="run-stream-small-")
    for name, query in tables.items():
        spark.range(12).createOrReplaceTempView("ids")
        spark.sql(query).repartition(6).write.parquet(f"{base}/{name}.parquet")
    return base


#: One archive whose root page lists eleven directories with a file each; made up for the tests.
_ARCHIVE = {
    "archive_roots": """select 1L root_id, 'https://a.example/' base_url, 'compounds' file_filter, '/m' download_dir,
        2 num_workers, 10 timeout_s, 1 retries, timestamp '2024-01-01' registered_at from ids where id = 0""",
    "index_pages": """select id page_id, if(id = 0, 'https://a.example/', concat('https://a.example/d', id, '/')) url,
        timestamp '2024-01-01' fetched_at, 200 http_status, 'text/html' content_type, cast(null as string) fetch_error,
        if(id = 0, array_join(transform(sequence(1, 11), n -> concat('<a href="d', n, '/">d</a>')), ''),
           '<a href="compounds.parquet">f</a>') html from ids""",
    "mirror_listing": """select '/m/d1/compounds.parquet' path, false is_dir, 1L size_bytes,
        timestamp '2024-01-01' modified_at from ids where id = 0""",
}
_LOG = {"mirror_log": """select '/log/a' log_path, id line_no, if(id % 3 = 2, '  more',
        concat('2024-01-01 00:00:', lpad(id, 2, '0'), ',000 - INFO - Downloaded: /m/f', id)) line from ids"""}


def _batches(base: str) -> list[str]:
    return [name for name in os.listdir(f"{base}/state/checkpoint/commits") if name.isdigit()]


def test_pending_transfers_of_many_small_files_stream_in_one_batch(spark):
    base = _small_files(spark, _ARCHIVE)
    final = jobs.stream_pending_transfers_job(spark, base, f"{base}/state")
    assert sorted(r.destination for r in final.collect()) == sorted(f"/m/d{n}/compounds.parquet" for n in range(2, 12))
    assert _batches(base) == ["0"]


def test_table_of_many_small_files_streams_in_one_batch(spark):
    base = _small_files(spark, _ARCHIVE)
    final = jobs.stream_manifest_job(spark, base, f"{base}/state")
    assert sorted(r.dir_pos for r in final.collect()) == list(range(11))
    assert _batches(base) == ["0"]


def test_log_of_many_small_files_streams_in_one_batch(spark):
    base = _small_files(spark, _LOG)
    final = jobs.stream_log_audit_job(spark, base, f"{base}/state")
    assert {r.line_no: r.local_path for r in final.collect()} == {
        n: f"/m/f{n}" + ("\n  more" if n % 3 == 1 else "") for n in range(12) if n % 3 < 2}
    assert _batches(base) == ["0"]


def test_ledger_from_logs_stores_the_parsed_records_once(spark):
    from arcmirror.session import checkpoint_dir
    runs = f"{checkpoint_dir(spark).removeprefix('file://')}/arcmirror-runs"
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    ledger = jobs.ledger_from_logs_job(spark, _small_files(spark, _ARCHIVE | _LOG))
    assert {r.line_no for r in ledger.collect()} == {n for n in range(12) if n % 3 < 2}
    assert len([name for name in set(os.listdir(runs)) - before if name.startswith("mirror-log-audit")]) == 1
