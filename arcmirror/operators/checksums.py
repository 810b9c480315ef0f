"""Sizes and digests of stored files, read back on executors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_code
from ..sources.storage import Storage

CHUNK = 1 << 20


def _hash_files(storage: Storage, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests = [], []
        for uri in batch.column("destination").to_pylist():
            digest, size = hashlib.sha256(), 0
            with storage.open_input(uri) as file:
                while chunk := file.read(CHUNK):
                    digest.update(chunk)
                    size += len(chunk)
            sizes.append(size)
            digests.append(digest.hexdigest())
        yield pa.record_batch({**{name: batch.column(name) for name in batch.schema.names},
                               "size_bytes": pa.array(sizes, pa.int64()), "sha256": pa.array(digests, pa.string())})


def file_checksums(files: DataFrame, storage: Storage) -> DataFrame:
    """``files`` with ``size_bytes`` and ``sha256`` (lower-case hex) of the bytes
    now stored at ``destination``.  Files are read in chunks, so their size doesn't
    matter; one that can't be read stops the job, as it was there a moment ago."""
    ship_code()
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema)
    return files.repartition(n, "destination").mapInArrow(partial(_hash_files, storage), f"{schema}, size_bytes long, sha256 string")
