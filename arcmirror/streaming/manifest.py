"""Keeping the manifest and the pending-transfer list current while index
page fetches arrive as a stream.

Each micro-batch:

1. merges the batch's successful fetches into the *pages* table (latest
   successful fetch per URL; late and repeated rows change nothing);
2. finds the roots whose root page or a directory page changed;
3. recomputes only those roots' manifest rows (or planned tasks) from the
   pages table and replaces them in the result table.

For pending transfers, a root's tasks can lose their destination to
another root's task, so the batch also re-decides every task whose
destination an affected root had or has.

Progress is checkpointed by Structured Streaming; results are versioned by
micro-batch (see ``streaming.state``), so a stop and restart at any point
gives the same final tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.html import page_hrefs
from ..operators.inventory import scan_inventory, skip_existing
from ..operators.manifest import MANIFEST_COLUMNS, crawlable_roots, manifest_with_settings, root_directory_rows
from ..operators.planning import PLAN_COLUMNS, TASK_KEY, conflict_losers, plan_manifest, safe_tasks
from ..operators.roots import valid_roots
from ..operators.snapshots import is_ok_fetch
from . import state

PAGES_SCHEMA = "url string, page_id long, fetched_at timestamp, hrefs array<string>"
MANIFEST_SCHEMA = "root_id long, dir_pos int, directory string, file_pos int, file_url string"
PLAN_SCHEMA = ("root_id long, dir_pos int, directory string, file_pos int, file_url string, "
               "file_name string, rel_path string, destination string")


def _latest_per_url(df: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "page_id")
    return df.groupBy("url").agg(F.max_by(F.struct("page_id", "fetched_at", "hrefs"), order).alias("p")) \
        .select("url", "p.page_id", "p.fetched_at", "p.hrefs")


def merge_pages(spark: SparkSession, folder: str, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of fetches into the pages table.

    Returns (pages, changed): the new pages table and the URLs whose latest
    successful page changed in this batch.
    """
    ok = batch.where(is_ok_fetch(F.col("http_status"), F.col("html")))
    order = F.struct("fetched_at", "page_id")
    newest = ok.groupBy("url").agg(F.max_by(F.struct("page_id", "fetched_at", "html"), order).alias("p")) \
        .select("url", "p.page_id", "p.fetched_at", page_hrefs(F.col("p.html")).alias("hrefs"))
    previous = state.read_version(spark, f"{folder}/pages", PAGES_SCHEMA, below=batch_id)
    state.write_version(_latest_per_url(previous.unionByName(newest)), f"{folder}/pages", batch_id)
    pages = spark.read.schema(PAGES_SCHEMA).parquet(f"{folder}/pages/v={batch_id}")
    before = previous.select("url", F.col("page_id").alias("before"))
    changed = pages.join(before, "url", "left") \
        .where(F.col("before").isNull() | (F.col("before") != F.col("page_id"))).select("url")
    return pages, changed


def affected_roots(roots: DataFrame, pages: DataFrame, changed: DataFrame) -> DataFrame:
    """root_id of roots whose root page or one of whose directory pages changed."""
    by_root = roots.join(changed.select(F.col("url").alias("base_url")), "base_url", "left_semi")
    dirs = root_directory_rows(roots.select("root_id", "base_url"), pages)
    by_dir = dirs.join(changed.select(F.col("url").alias("dir_url")), "dir_url", "left_semi")
    return by_root.select("root_id").unionByName(by_dir.select("root_id")).distinct()


def _run(source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         trigger: dict | None) -> None:
    query = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()


def table_stream(spark: SparkSession, source_dir: str, pattern: str | None = None,
                 files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet files in ``source_dir`` (with ``pattern``: those of the
    file or folder that it names) as a stream, taking ``files_per_batch`` files per
    micro-batch in the order the files appear.

    With ``bytes_per_batch``, a micro-batch takes as many files as fit in that size
    instead, one at least.  A table of many small files is then read in few
    micro-batches, each of which has to update the result tables."""
    path = source_dir
    if pattern:
        # As a glob, the last letter in brackets, the path may name one file or a folder of part files.
        path = f"{source_dir.rstrip('/')}/{pattern[:-1]}[{pattern[-1]}]"
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    stream = spark.readStream.option(*limit)
    return stream.schema(spark.read.parquet(path).schema).parquet(path)


def stream_manifest(spark: SparkSession, pages: DataFrame, roots: DataFrame, folder: str,
                    trigger: dict | None = None) -> DataFrame:
    """Run the manifest stream over the streaming DataFrame ``pages`` until
    it is exhausted (or forever with a processing-time trigger) and return
    the current manifest.  ``folder`` holds the checkpoint and the tables."""
    usable = crawlable_roots(roots)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current, changed = merge_pages(spark, folder, batch, batch_id)
        touched = affected_roots(usable, current, changed)
        rows = manifest_with_settings(usable.join(touched, "root_id", "left_semi"), current) \
            .select(*MANIFEST_COLUMNS)
        state.upsert(spark, f"{folder}/manifest", MANIFEST_SCHEMA, batch_id, touched, ["root_id"], rows)

    _run(pages, handle, f"{folder}/checkpoint", trigger)
    return state.read_version(spark, f"{folder}/manifest", MANIFEST_SCHEMA)


def stream_pending_transfers(spark: SparkSession, pages: DataFrame, roots: DataFrame, listing: DataFrame,
                             folder: str, trigger: dict | None = None) -> DataFrame:
    """Run the pending-transfer stream and return the current list of tasks
    an uncapped mirror run would transfer now."""
    usable = valid_roots(roots)
    inventory_path = f"{folder}/inventory"
    scan_inventory(listing, usable).write.mode("overwrite").parquet(inventory_path)
    inventory = spark.read.parquet(inventory_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current, changed = merge_pages(spark, folder, batch, batch_id)
        touched = affected_roots(usable, current, changed)
        new_rows = plan_manifest(manifest_with_settings(usable.join(touched, "root_id", "left_semi"), current)) \
            .select(*PLAN_COLUMNS)
        old_plan = state.read_version(spark, f"{folder}/plan", PLAN_SCHEMA, below=batch_id)
        state.upsert(spark, f"{folder}/plan", PLAN_SCHEMA, batch_id, touched, ["root_id"], new_rows)
        plan = spark.read.schema(PLAN_SCHEMA).parquet(f"{folder}/plan/v={batch_id}")
        destinations = old_plan.join(touched, "root_id", "left_semi").select("destination") \
            .unionByName(new_rows.select("destination")).distinct()
        involved = plan.join(touched, "root_id", "left_semi") \
            .unionByName(plan.join(destinations, "destination", "left_semi")).distinct()
        kept = skip_existing(safe_tasks(involved), inventory)
        pending = kept.join(conflict_losers(involved).select(*TASK_KEY), TASK_KEY, "left_anti").select(*PLAN_COLUMNS)
        previous = state.read_version(spark, f"{folder}/pending", PLAN_SCHEMA, below=batch_id)
        kept_prev = previous.join(touched, "root_id", "left_anti").join(destinations, "destination", "left_anti") \
            .join(involved.select(*TASK_KEY), TASK_KEY, "left_anti")
        state.write_version(kept_prev.unionByName(pending), f"{folder}/pending", batch_id)

    _run(pages, handle, f"{folder}/checkpoint", trigger)
    return state.read_version(spark, f"{folder}/pending", PLAN_SCHEMA)
