"""Keeping the mirror's audit table current while log lines are shipped as
a stream.

Each micro-batch stores its lines in a line log, then re-parses every log
file the batch touched from all of that file's lines seen so far, and
replaces those files' records and quarantined lines in the result.  Lines
may arrive late, twice, or before the record they continue; re-parsing the
whole file keeps the result equal to a batch parse of everything seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.logs import QUARANTINE_COLUMNS, RECORD_COLUMNS, parse_mirror_log
from . import state
from .manifest import _run

LINE_SCHEMA = "log_path string, line_no long, line string"
AUDIT_SCHEMA = ("log_path string, line_no long, ts timestamp, level string, event string, local_path string, "
                "file_url string, attempt int, error string, message string, text string, reason string, "
                "kind string")


def stream_log_audit(spark: SparkSession, lines: DataFrame, folder: str,
                     trigger: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the audit stream over the streaming DataFrame ``lines`` and return
    the current (records, quarantine) tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.append_batch(batch.select("log_path", "line_no", "line"), f"{folder}/lines", batch_id)
        touched = batch.select("log_path").distinct()
        seen = state.read_log(spark, f"{folder}/lines", LINE_SCHEMA, upto=batch_id) \
            .join(touched, "log_path", "left_semi")
        parsed = parse_mirror_log(seen).select(*[F.col(c) for c in _audit_columns()])
        state.upsert(spark, f"{folder}/audit", AUDIT_SCHEMA, batch_id, touched, ["log_path"], parsed)

    _run(lines, handle, f"{folder}/checkpoint", trigger)
    audit = state.read_version(spark, f"{folder}/audit", AUDIT_SCHEMA)
    return (audit.where(F.col("kind") == "record").select(*RECORD_COLUMNS),
            audit.where(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS))


def _audit_columns() -> list[str]:
    return [part.strip().split(" ")[0] for part in AUDIT_SCHEMA.split(",")]
