"""Copying files on executors: one attempt per task, or retries with a budget.

Concurrency.  Requests are bounded per host by the smallest ``num_workers``
of the roots using that host.  Each task is given a *lane*
``xxhash64(file_url) mod workers``; rows are hash-partitioned by (host, lane)
and every partition issues one request at a time, so a host never sees more
than ``workers`` concurrent requests, while different hosts proceed in
parallel.  All tasks of one URL share a lane, so its requests are numbered
in discovery order.

Pauses.  Inside a partition a small cooperative loop takes the next ready
attempt: while one URL waits out its retry pause, other URLs of the lane
are transferred.  Attempts of one task stay sequential, with the pause
between them and none after the last.

Outcomes.  Every task gives exactly one ledger row; a failing task never
fails the Spark job.  Files are written atomically (``Storage``), and a
destination found present when its task starts is reported 'skipped', which
also makes a re-executed Spark task harmless.  The ledger is written once
and re-read, so later actions never repeat a transfer.
"""

from __future__ import annotations

import heapq
import time
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.openers import NoAnswer
from ..sources.storage import ShortBody
from .common import with_lanes

LEDGER_COLUMNS = ["root_id", "dir_pos", "file_pos", "file_url", "rel_path", "status", "attempts",
                  "bytes", "error", "finished_at", "failures"]
LEDGER_SCHEMA = ("root_id long, dir_pos int, file_pos int, file_url string, rel_path string, "
                 "status string, attempts int, bytes long, error string, finished_at timestamp, "
                 "failures array<struct<ts:timestamp,error:string>>")
_TS = pa.timestamp("us", tz="UTC")
_ARROW_LEDGER = pa.schema([
    ("root_id", pa.int64()), ("dir_pos", pa.int32()), ("file_pos", pa.int32()), ("file_url", pa.string()),
    ("rel_path", pa.string()), ("status", pa.string()), ("attempts", pa.int32()), ("bytes", pa.int64()),
    ("error", pa.string()), ("finished_at", _TS),
    ("failures", pa.list_(pa.struct([("ts", _TS), ("error", pa.string())])))])

#: Request columns the transfer stage reads.
TASK_INPUT = ["root_id", "dir_pos", "file_pos", "file_url", "rel_path", "destination",
              "attempt_budget", "timeout_s", "num_workers", "prior_requests"]

#: Rows per Arrow batch in the transfer stage; replayed payloads travel in
#: the rows, so batches are kept small.
TRANSFER_BATCH_ROWS = 256

#: Requests that a transfer partition gets before the work is cut finer than the
#: cluster's cores.  Each partition ends by waiting out its last retry pauses, some
#: seconds in which its core is idle; fewer requests than this take less time.
PARTITION_REQUESTS = 20_000


def partition_count(requests: int, cores: int, most: int) -> int:
    """Partitions for a number of requests: one for each core, more for large runs."""
    return min(most, max(cores, requests // PARTITION_REQUESTS))


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _attempt(client, storage, row: dict, n: int) -> tuple[bool, int | None, str | None]:
    """One request and, on a 2xx answer, one atomic write."""
    try:
        answer = client.request(row, n, float(row.get("timeout_s") or 10))
        if not 200 <= answer.status <= 299:
            if answer.chunks is not None and hasattr(answer.chunks, "close"):
                answer.chunks.close()
            return False, None, f"http_{answer.status}: server answered {answer.status}"
        written = storage.write_atomic(row["destination"], answer.chunks or iter(()), answer.length)
        return True, written, None
    except ShortBody as err:
        return False, None, f"short_body: {err}"
    except NoAnswer as err:
        return False, None, str(err)
    except ConnectionResetError as err:
        return False, None, str(err) if str(err).startswith("reset") else f"reset: {err}"
    except Exception as err:
        return False, None, f"{type(err).__name__}: {err}"


class _Group:
    """Tasks of one URL, transferred one after another in discovery order."""

    def __init__(self, row: dict):
        self.rows = [row]
        self.index = 0
        self.attempt = 0
        self.failures: list[dict] = []

    @property
    def task(self) -> dict:
        return self.rows[self.index]

    def advance(self) -> bool:
        self.index += 1
        self.attempt = 0
        self.failures = []
        return self.index < len(self.rows)


def _ledger_row(task: dict, status: str, attempts: int, nbytes, error, failures) -> dict:
    return {"root_id": task["root_id"], "dir_pos": task["dir_pos"], "file_pos": task["file_pos"],
            "file_url": task["file_url"], "rel_path": task["rel_path"], "status": status,
            "attempts": attempts, "bytes": nbytes, "error": error, "finished_at": _now(),
            "failures": list(failures)}


class _Lane:
    """The partition's cooperative loop: one request in flight at a time;
    a URL waiting out its retry pause lets the next ready URL go first, and
    new rows are read from the input while nothing else is ready."""

    def __init__(self, client, storage, retry_delay: float, stop_after: int | None, replace: bool = False):
        self.client, self.storage, self.replace = client, storage, replace
        self.retry_delay, self.stop_after = retry_delay, stop_after
        #: Requests made to each URL whose tasks may still come (rows arrive by URL).
        self.counters: dict[str, int] = {}
        self.newest: str | None = None
        self.active: dict[str, _Group] = {}
        self.ready: list = []
        self.seq = 0
        self.finished = 0

    def _push(self, at: float, group: _Group) -> None:
        self.seq += 1
        heapq.heappush(self.ready, (at, self.seq, group))

    def _forget(self, url: str | None) -> None:
        if url != self.newest and url not in self.active:
            self.counters.pop(url, None)

    def add(self, row: dict) -> None:
        before, self.newest = self.newest, row["file_url"]
        self._forget(before)
        group = self.active.get(row["file_url"])
        if group is not None:
            group.rows.append(row)
            return
        group = _Group(row)
        self.active[row["file_url"]] = group
        self._push(0.0, group)

    def stopped(self) -> bool:
        return self.stop_after is not None and self.finished >= self.stop_after

    def has_ready(self) -> bool:
        return bool(self.ready) and self.ready[0][0] <= time.monotonic()

    def step(self, out: list) -> None:
        """Run the next attempt, sleeping first if it is not due yet."""
        at, _, group = heapq.heappop(self.ready)
        task = group.task
        if self.stopped():
            if group.attempt:
                out.append(_ledger_row(task, "interrupted", group.attempt, None,
                                       "interrupted: run stopped before the task finished", group.failures))
            self.active.pop(task["file_url"], None)
            self._forget(task["file_url"])
            return
        wait = at - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        if group.attempt == 0 and not self.replace and self.storage.exists(task["destination"]):
            out.append(_ledger_row(task, "skipped", 0, None, None, []))
        elif group.attempt == 0 and (task["attempt_budget"] or 0) <= 0:
            out.append(_ledger_row(task, "failed", 0, None, "no attempts allowed", []))
            self.finished += 1
        else:
            url = task["file_url"]
            self.counters[url] = self.counters.get(url, task.get("prior_requests") or 0) + 1
            group.attempt += 1
            ok, nbytes, error = _attempt(self.client, self.storage, task, self.counters[url])
            if ok:
                out.append(_ledger_row(task, "downloaded", group.attempt, nbytes, None, group.failures))
                self.finished += 1
            else:
                group.failures.append({"ts": _now(), "error": error})
                if group.attempt < task["attempt_budget"]:
                    self._push(time.monotonic() + self.retry_delay, group)
                    return
                out.append(_ledger_row(task, "failed", group.attempt, None, error, group.failures))
                self.finished += 1
        if group.advance():
            self._push(0.0, group)
        else:
            self.active.pop(task["file_url"], None)
            self._forget(task["file_url"])


def _transfer_partition(client, storage, retry_delay: float, stop_after: int | None, replace: bool, batches):
    lane = _Lane(client, storage, retry_delay, stop_after, replace)
    rows = (row for batch in batches for row in batch.to_pylist())
    exhausted = False
    out: list[dict] = []
    while True:
        while not exhausted and not lane.has_ready():
            row = next(rows, None)
            if row is None:
                exhausted = True
            elif not lane.stopped():
                lane.add(row)
        if not lane.ready:
            break
        lane.step(out)
        if len(out) >= TRANSFER_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW_LEDGER)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema=_ARROW_LEDGER)


def run_transfers(tasks: DataFrame, opener, storage, out_path: str, *, retry_delay: float = 2.0,
                  stop_after: int | None = None, partitions: int | None = None, replace: bool = False) -> DataFrame:
    """Transfer each task of ``tasks`` (columns ``TASK_INPUT``) and store the
    ledger at ``out_path``.  Returns the stored ledger.

    With ``replace``, an existing destination is fetched again; its old bytes stay
    until the new ones are complete."""
    spark = tasks.sparkSession
    ship_code()
    # The request table is stored first: sizing the lanes and the transfer
    # itself then read it instead of re-running the planning lineage, and a
    # lost executor recomputes from the stored table.
    tasks.select(*TASK_INPUT).write.mode("overwrite").parquet(f"{out_path}-requests")
    stored = spark.read.parquet(f"{out_path}-requests")
    requests = opener.prepare(with_lanes(stored, "file_url"), "file_url")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if partitions is None and stop_after is None:
        n = partition_count(stored.count(), spark.sparkContext.defaultParallelism, n)
    ordered = requests.repartition(max(n, 1), "host", "lane") \
        .sortWithinPartitions("host", "lane", "file_url", "root_id", "dir_pos", "file_pos")
    job = partial(_transfer_partition, opener.client(), storage, float(retry_delay), stop_after, replace)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(TRANSFER_BATCH_ROWS))
    try:
        ordered.mapInArrow(job, LEDGER_SCHEMA).write.mode("overwrite").parquet(out_path)
    finally:
        spark.conf.set(key, previous)
    return spark.read.parquet(out_path)


def transfer_inputs(tasks: DataFrame, budget: F.Column, prior: DataFrame | None = None) -> DataFrame:
    """Planned tasks (with root settings) shaped as transfer requests.

    ``budget`` is the number of attempts per task; ``prior`` optionally gives
    (file_url, prior_requests) already made to each URL in earlier runs.
    """
    shaped = tasks.withColumn("attempt_budget", budget.cast("int"))
    if prior is None:
        shaped = shaped.withColumn("prior_requests", F.lit(0).cast("long"))
    else:
        shaped = shaped.join(prior, "file_url", "left") \
            .withColumn("prior_requests", F.coalesce("prior_requests", F.lit(0)).cast("long"))
    return shaped.select(*TASK_INPUT)


def transfer_files(tasks: DataFrame, opener, storage, out_path: str, **kw) -> DataFrame:
    """One attempt per task.  Ledger columns without ``failures``."""
    ledger = run_transfers(transfer_inputs(tasks, F.lit(1)), opener, storage, out_path, retry_delay=0.0, **kw)
    return ledger.drop("failures")


def transfer_with_retry(tasks: DataFrame, opener, storage, out_path: str, *, retry_delay: float = 2.0,
                        prior: DataFrame | None = None, **kw) -> DataFrame:
    """Up to the root's ``retries`` attempts per task, stopping at the first
    success; ``failures`` lists every failed attempt's time and error."""
    inputs = transfer_inputs(tasks, F.col("retries"), prior)
    return run_transfers(inputs, opener, storage, out_path, retry_delay=retry_delay, **kw)
