"""Keyed result tables maintained from ``foreachBatch``.

A table is a folder of versions ``v=<batch id>``; each micro-batch writes
one new version computed from the newest version *below* its batch id, and
Spark's ``_SUCCESS`` marker commits it.  Replaying a batch after a failure
rewrites the same version from the same inputs, so the result is the same
however often a batch runs; readers take the newest committed version.

Append-only logs (``log/batch=<id>``) keep what each micro-batch brought,
written the same idempotent way.

A ``Versions`` tracker removes superseded versions that the same run wrote,
keeping the newest two so that a replayed batch still finds its input.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ..sources.storage import resolve

_VERSION = re.compile(r"^v=(\d+)$")


def committed_versions(path: str) -> list[int]:
    """Batch ids of the committed versions of the table at ``path``."""
    from pyarrow import fs as pafs
    filesystem, root = resolve(path)
    try:
        infos = filesystem.get_file_info(pafs.FileSelector(root, allow_not_found=True))
    except FileNotFoundError:
        return []
    versions = []
    for info in infos:
        m = _VERSION.match(info.base_name)
        if m and info.type == pafs.FileType.Directory:
            if filesystem.get_file_info(f"{info.path}/_SUCCESS").type != pafs.FileType.NotFound:
                versions.append(int(m.group(1)))
    return sorted(versions)


def read_version(spark: SparkSession, path: str, schema: str, below: int | None = None) -> DataFrame:
    """The newest committed version (below ``below`` when given), or an
    empty table with ``schema``."""
    versions = [v for v in committed_versions(path) if below is None or v < below]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={versions[-1]}")


class Versions:
    """Versions written by this run, per table; older ones are removed once
    two newer versions of the same table are committed."""

    KEEP = 2

    def __init__(self):
        self.written: dict[str, list[int]] = {}

    def wrote(self, path: str, batch_id: int) -> None:
        mine = self.written.setdefault(path, [])
        if batch_id not in mine:
            mine.append(batch_id)
        committed = set(committed_versions(path))
        newer = sorted(v for v in committed if v <= batch_id)
        if len(newer) <= self.KEEP:
            return
        cutoff = newer[-self.KEEP]
        filesystem, root = resolve(path)
        for version in [v for v in mine if v < cutoff]:
            filesystem.delete_dir(f"{root}/v={version}")
            mine.remove(version)


_RUN_VERSIONS = Versions()


def write_version(df: DataFrame, path: str, batch_id: int, versions: Versions | None = None) -> None:
    df.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    (versions or _RUN_VERSIONS).wrote(path, batch_id)


def upsert(spark: SparkSession, path: str, schema: str, batch_id: int, replaced: DataFrame,
           key: list[str], rows: DataFrame) -> None:
    """New version: the previous rows whose ``key`` is not in ``replaced``,
    plus ``rows`` (which replace or delete everything under those keys)."""
    previous = read_version(spark, path, schema, below=batch_id)
    kept = previous.join(replaced.select(*key).distinct(), key, "left_anti")
    write_version(kept.unionByName(rows.select(*previous.columns)), path, batch_id)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows in the log at ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def read_log(spark: SparkSession, path: str, schema: str, upto: int | None = None) -> DataFrame:
    """All logged rows, optionally only of batches up to ``upto``."""
    from pyarrow import fs as pafs
    filesystem, root = resolve(path)
    if filesystem.get_file_info(root).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, batch long").parquet(path)
    if upto is not None:
        log = log.where(log.batch <= upto)
    return log.drop("batch")
