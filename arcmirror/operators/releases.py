"""Mirrored Parquet releases as one table.

Every directory of an archive is a release.  ``load_releases`` appends the rows
of all files that are new in a mirror folder, or have changed there, to a table
and records each file in the table's file list.  Rows count only through the
list's newest entry for their file.  So a load that stopped half-way leaves no
trace, a replaced file replaces its rows, and nothing is ever deleted.

Layout: ``rows/`` (partitioned by load and release) and ``files/`` (one entry per
file and load, with the error of each unreadable file).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.paths import directory_of, file_name, folder_prefix
from ..session import ship_code, stored
from ..sources.storage import Storage, storage_listing
from .common import bounded_broadcast

FILES_SCHEMA = ("release string, path string, size_bytes long, modified_at timestamp, load string, "
                "rows long, error string")
#: Columns that a load adds to the rows of a file.
RESERVED = ("release", "source_path", "load")


def _same_kind(found: pa.DataType, wanted: pa.DataType) -> bool:
    kinds = (pa.types.is_integer, pa.types.is_floating, pa.types.is_boolean, pa.types.is_timestamp, pa.types.is_date,
             pa.types.is_decimal, lambda t: pa.types.is_string(t) or pa.types.is_large_string(t), pa.types.is_nested)
    return all(kind(found) == kind(wanted) for kind in kinds)


def _read_footers(storage: Storage, folder: str, wanted: pa.Schema, batches) -> Iterator[pa.RecordBatch]:
    """Each file's number of rows, or the reason why it can't be read."""
    import pyarrow.parquet as pq
    for batch in batches:
        rows, errors = [], []
        for path in batch.column("path").to_pylist():
            count = error = None
            try:
                with storage.open_input(folder + path) as file:
                    footer = pq.ParquetFile(file)
                    count = footer.metadata.num_rows
                    other = [f.name for f in footer.schema_arrow if f.name in wanted.names and not _same_kind(f.type, wanted.field(f.name).type)]
                    if other:
                        count, error = None, f"columns of another type: {', '.join(other)}"
            except Exception as err:
                error = f"{type(err).__name__}: {err}"
            rows.append(count)
            errors.append(error)
        yield pa.record_batch({**{name: batch.column(name) for name in batch.schema.names},
                               "rows": pa.array(rows, pa.int64()), "error": pa.array(errors, pa.string())})


def release_files(spark: SparkSession, folder: str, storage: Storage, suffix: str = ".parquet") -> DataFrame:
    """The files that a mirror folder holds now: ``release`` (their directory),
    ``path`` (below the folder), ``size_bytes`` and ``modified_at``.  Names that
    start with '.' or '_' are not data."""
    found = storage_listing(spark.createDataFrame([(folder,)], "folder string"), storage)
    name = file_name(F.col("path"))
    return (found.where(~F.col("is_dir") & F.col("path").endswith(suffix) & ~F.substring(name, 1, 1).isin(".", "_"))
            .withColumn("path", F.expr(f"substring(path, {len(folder) + 1})"))
            .select(directory_of(F.col("path")).alias("release"), "path", "size_bytes", "modified_at"))


def _table(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, empty where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def file_list(spark: SparkSession, table: str) -> DataFrame:
    """The newest entry of every file that was ever loaded into ``table``."""
    entries = _table(spark, f"{table}/files", FILES_SCHEMA)
    latest = entries.groupBy("path").agg(F.max_by(F.struct(*entries.columns), "load").alias("entry"))
    return latest.select("entry.*")


def unreadable_files(spark: SparkSession, table: str) -> DataFrame:
    """Files without rows in ``table``, with their path and the reason."""
    return file_list(spark, table).where("error is not null").select("release", "path", "size_bytes", "error")


def _below(path: Column, folder: str) -> Column:
    """The part of a file's URI below ``folder``, whatever form its scheme and host have."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    bare = F.regexp_replace(decoded, "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    root = F.regexp_replace(F.lit(folder), "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return bare.substr(F.length(root) + 1, F.length(bare))


def read_releases(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All loaded rows: ``release``, then the columns of ``schema``."""
    rows = _table(spark, f"{table}/rows", StructType([*schema.fields]).add("source_path", "string").add("load", "string").add("release", "string"))
    current = bounded_broadcast(file_list(spark, table).where("error is null").select(F.col("path").alias("source_path"), "load"))
    return rows.join(current, ["source_path", "load"], "left_semi").select("release", *schema.names)


def load_releases(spark: SparkSession, folder: str, table: str, schema: StructType, storage: Storage) -> DataFrame:
    """Load all new and changed Parquet files below ``folder`` into ``table`` and
    return the whole table (see ``read_releases``).

    Columns are matched by name; one that a file lacks is null.  A file that isn't
    Parquet, breaks off, or has a column of another type adds no rows and is listed
    with its error until it changes.  Loading again without changes writes nothing.
    """
    clash = set(RESERVED) & set(schema.names)
    if clash:
        raise ValueError(f"reserved column names: {', '.join(sorted(clash))}")
    ship_code()
    folder = folder if folder.endswith("/") else folder + "/"
    known = file_list(spark, table).select("path", "size_bytes", "modified_at")
    fresh = release_files(spark, folder, storage).join(known, ["path", "size_bytes", "modified_at"], "left_anti")
    wanted = spark.createDataFrame([], schema).toArrow().schema
    files = stored(fresh.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path").mapInArrow(
        partial(_read_footers, storage, folder, wanted),
        "path string, size_bytes long, modified_at timestamp, release string, rows long, error string"), spark, "release-files")
    oldest = files.agg(F.min("modified_at").cast("long").alias("at")).first()["at"]
    if oldest is None:
        return read_releases(spark, table, schema)
    load = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    root = storage.rebased(folder)
    since = datetime.fromtimestamp(oldest, timezone.utc) - timedelta(days=1)
    rows = (spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .option("ignoreCorruptFiles", "true").option("modifiedAfter", f"{since:%Y-%m-%dT%H:%M:%S}").option("timeZone", "UTC").parquet(root)
            .select("*", _below(F.col("_metadata.file_path"), root).alias("source_path")))
    readable = bounded_broadcast(files.where("error is null").select(F.col("path").alias("source_path"), "release"))
    rows.join(readable, "source_path").withColumn("load", F.lit(load)).select(*schema.names, "source_path", "load", "release") \
        .write.mode("append").partitionBy("load", "release").parquet(f"{table}/rows")
    # A file that broke off has fewer rows than its footer says.
    arrived = _table(spark, f"{table}/rows", "source_path string, load string, release string").where(F.col("load") == load) \
        .groupBy(F.col("source_path").alias("path")).agg(F.count(F.lit(1)).alias("arrived"))
    short = F.col("error").isNull() & (F.coalesce("arrived", F.lit(0)) != F.col("rows"))
    files.join(arrived, "path", "left").select(
        "release", "path", "size_bytes", "modified_at", F.lit(load).alias("load"), F.coalesce("arrived", F.lit(0)).cast("long").alias("rows"),
        F.when(short, F.concat(F.lit("broke off: "), F.coalesce("arrived", F.lit(0)), F.lit(" of "), "rows", F.lit(" rows"))).otherwise(F.col("error")).alias("error")) \
        .write.mode("append").parquet(f"{table}/files")
    return read_releases(spark, table, schema)
