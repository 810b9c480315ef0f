"""Fetching index pages on executors.

Each partition's task requests its URLs one at a time.  The request table is
hash-partitioned either on the URL into ``num_workers`` partitions, which
bounds the requests in flight for the whole job, or on host and lane, which
bounds them for each host while many hosts are read at once.  Results are
written once to the run folder and re-read, so later actions reuse the
fetched pages instead of requesting them again.
"""

from __future__ import annotations

import time
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.openers import NoAnswer
from .common import with_lanes

PAGE_RESULT_SCHEMA = "url string, http_status int, html string, error string, attempts int"
_ARROW_SCHEMA = pa.schema([("url", pa.string()), ("http_status", pa.int32()), ("html", pa.string()),
                           ("error", pa.string()), ("attempts", pa.int32())])


#: Page bodies that a task holds before it passes them on.
PAGES_HELD = 50


def _decode(answer) -> str | None:
    if answer.text is not None or answer.chunks is None:
        return answer.text
    body = b"".join(answer.chunks)
    try:
        return body.decode(answer.charset or "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def _fetch_partition(client, timeout: float, retries: int, retry_delay: float, batches):
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            status, html, error, attempts = None, None, None, 0
            for attempt in range(1, retries + 1):
                attempts = attempt
                try:
                    answer = client.request(row, attempt, timeout)
                    status, html, error = answer.status, _decode(answer), None
                    break
                except NoAnswer as err:
                    error = str(err)
                except Exception as err:
                    error = f"no_response: {err}"
                if attempt < retries and retry_delay > 0:
                    time.sleep(retry_delay)
            if attempts == 0:
                error = "no_response: no attempts allowed"
            out.append({"url": row["url"], "http_status": status, "html": html,
                        "error": error, "attempts": attempts})
            if len(out) == PAGES_HELD:
                yield pa.RecordBatch.from_pylist(out, schema=_ARROW_SCHEMA)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema=_ARROW_SCHEMA)


def fetch_pages(urls: DataFrame, opener, out_path: str, *, num_workers: int | None = 8,
                timeout: float = 10.0, retries: int = 3, retry_delay: float = 0.0) -> DataFrame:
    """Fetch every distinct URL of ``urls`` (column ``url``).

    At most ``num_workers`` requests are in flight.  None bounds each host
    instead, by the smallest ``num_workers`` of its rows in ``urls``.

    One row per URL: http_status (null when no answer came), html (the body,
    also for error pages; null when no answer came), error (non-null exactly
    when there was no answer after ``retries`` attempts), attempts.
    Results are stored at ``out_path`` and the stored table is returned.
    """
    spark = urls.sparkSession
    ship_code()
    urls = urls.where(F.col("url").isNotNull())
    if num_workers is None:
        asked = with_lanes(urls.select("url", "num_workers"), "url").select("url", "host", "lane").distinct()
        spread = opener.prepare(asked, "url").repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "host", "lane")
    else:
        spread = opener.prepare(urls.select("url").distinct(), "url").repartition(max(int(num_workers), 1), "url")
    job = partial(_fetch_partition, opener.client(), float(timeout), int(retries), float(retry_delay))
    spread.mapInArrow(job, PAGE_RESULT_SCHEMA).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
