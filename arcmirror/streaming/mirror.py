"""Mirroring continuously: as index fetches arrive, plan the new files of
the roots whose pages changed and copy them with retries.

Each micro-batch merges its fetches into the pages table, recomputes the
planned tasks of the affected roots, keeps those not yet present in the
mirror (stored listing plus a live listing of the download folders), safe,
and first at their destination, and transfers them.  A task that failed is
still pending, so the next batch that touches its root tries it again.  The batch's ledger rows are appended to the ledger log;
a replayed batch finds its finished files present and reports them
'skipped'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.manifest import manifest_with_settings
from ..operators.planning import pending_transfers, plan_manifest
from ..operators.roots import valid_roots
from ..operators.transfer import LEDGER_SCHEMA, transfer_with_retry
from ..plans.mirror import current_inventory
from ..sources.storage import Storage
from . import state
from .manifest import _run, affected_roots, merge_pages


def stream_mirror(spark: SparkSession, pages: DataFrame, roots: DataFrame, file_opener, storage: Storage,
                  folder: str, *, listing: DataFrame | None = None, retry_delay: float = 2.0,
                  trigger: dict | None = None) -> DataFrame:
    """Run the mirror stream and return the ledger of every batch so far."""
    usable = valid_roots(roots)
    ledger_path = f"{folder}/ledger"

    def handle(batch: DataFrame, batch_id: int) -> None:
        current, changed = merge_pages(spark, folder, batch, batch_id)
        touched = affected_roots(usable, current, changed)
        group = usable.join(touched, "root_id", "left_semi")
        tasks = plan_manifest(manifest_with_settings(group, current))
        todo = pending_transfers(tasks, current_inventory(group, storage, listing))
        moved = transfer_with_retry(todo, file_opener, storage, f"{folder}/transfers/batch={batch_id}",
                                    retry_delay=retry_delay)
        state.append_batch(moved, ledger_path, batch_id)

    _run(pages, handle, f"{folder}/checkpoint", trigger)
    return state.read_log(spark, ledger_path, LEDGER_SCHEMA)
