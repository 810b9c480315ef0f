"""Loading mirrored releases and comparing them, over small made-up files."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from arcmirror.operators.changes import RELEASE_CHANGES_SQL, apply_changes, release_changes
from arcmirror.operators.releases import load_releases, unreadable_files
from arcmirror.sources.storage import Storage

SCHEMA = StructType().add("id", "long").add("name", "string")


def publish(storage: Storage, path: str, **columns) -> None:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink, row_group_size=2)
    storage.write_atomic(path, [sink.getvalue().to_pybytes()], None)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_load_releases(spark):
    folder = tempfile.mkdtemp(prefix="run-releases-")
    storage, table = Storage(f"{folder}/mirror"), f"{folder}/table"
    publish(storage, "m/2024-01/a 1%20é+.parquet", id=[1, 2, 2], name=["x", None, None])
    publish(storage, "m/2024-02/b.parquet", name=["y"])
    publish(storage, "m/nested/deep/c.parquet", id=[9], name=["z"], other=[1])
    publish(storage, "m/2024-02/typed.parquet", id=["nine"], name=["z"])
    publish(storage, "m/2024-02/.b.parquet.part", id=[5], name=["unfinished"])
    for name, body in (("text", b"not Parquet"), ("empty", b""), ("cut", b"PAR1 and no footer")):
        storage.write_atomic(f"m/2024-02/{name}.parquet", [body], None)
    storage.write_atomic("m/2024-02/notes.txt", [b"x"], None)

    want = [("2024-01", 1, "x"), ("2024-01", 2, None), ("2024-01", 2, None), ("2024-02", None, "y"), ("nested/deep", 9, "z")]
    assert rows(load_releases(spark, "m", table, SCHEMA, storage)) == want
    bad = {r.path: r.error for r in unreadable_files(spark, table).collect()}
    assert set(bad) == {f"2024-02/{name}.parquet" for name in ("typed", "text", "empty", "cut")}
    assert bad["2024-02/typed.parquet"] == "columns of another type: id"

    files = {os.path.join(at, name) for at, _, names in os.walk(table) for name in names}
    assert rows(load_releases(spark, "m", table, SCHEMA, storage)) == want
    assert files == {os.path.join(at, name) for at, _, names in os.walk(table) for name in names}

    publish(storage, "m/2024-02/text.parquet", id=[7], name=["mended"])
    publish(storage, "m/2024-02/b.parquet", id=[3, 4], name=["new", "new"])
    assert rows(load_releases(spark, "m", table, SCHEMA, storage)) == [
        *want[:3], ("2024-02", 3, "new"), ("2024-02", 4, "new"), ("2024-02", 7, "mended"), want[4]]
    assert len(bad) - 1 == unreadable_files(spark, table).count()


def test_a_file_with_damaged_pages_adds_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-damaged-")
    storage = Storage(f"{folder}/mirror")
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table({"id": range(30_000), "name": [f"name {k}" for k in range(30_000)]}), sink, row_group_size=10_000)
    body = bytearray(sink.getvalue().to_pybytes())
    start = pq.read_metadata(pa.BufferReader(bytes(body))).row_group(2).column(0).dictionary_page_offset
    body[start:start + 3000] = bytes(3000)
    storage.write_atomic("m/r/damaged.parquet", [bytes(body)], None)
    publish(storage, "m/r/good.parquet", id=[1], name=["x"])
    assert rows(load_releases(spark, "m", f"{folder}/table", SCHEMA, storage)) == [("r", 1, "x")]
    assert unreadable_files(spark, f"{folder}/table").first().error.startswith("broke off")


def test_an_empty_mirror(spark):
    folder = tempfile.mkdtemp(prefix="run-empty-")
    assert load_releases(spark, "m", f"{folder}/table", SCHEMA, Storage(f"{folder}/mirror")).count() == 0
    with pytest.raises(ValueError):
        load_releases(spark, "m", f"{folder}/table", StructType().add("load", "long"), Storage(f"{folder}/mirror"))


SNAPSHOTS = [(2020, 1, "a"), (2020, 2, "b"), (2020, 3, None), (2020, 4, "A"), (2022, 1, "a"), (2022, 3, None), (2022, 4, "a"), (2022, 5, None),
             (2022, None, "n"), (2023, 2, "b"), (2023, 3, "c")]


def test_release_changes(spark):
    snapshots = spark.createDataFrame(SNAPSHOTS, "release int, key long, value string")
    found = release_changes(snapshots, ["key"], ["value"])
    assert rows(found) == sorted([
        (2022, 2, "removed", "b", None), (2022, 4, "changed", "A", "a"), (2022, 5, "added", None, None), (2022, None, "added", None, "n"),
        (2023, 1, "removed", "a", None), (2023, 2, "added", None, "b"), (2023, 3, "changed", None, "c"), (2023, 4, "removed", "a", None),
        (2023, 5, "removed", None, None), (2023, None, "removed", "n", None)], key=repr)
    for before, release in ((2020, 2022), (2022, 2023)):
        applied = apply_changes(snapshots.where(f"release = {before}"), found.where(f"release = {release}"), ["key"], ["value"])
        assert rows(applied) == sorted([r[1:] for r in SNAPSHOTS if r[0] == release], key=repr)
    assert release_changes(snapshots.limit(0), ["key"], ["value"]).count() == 0


def test_release_changes_match_reference_sql(spark):
    made = [(year, key, [None, "x", "y"][(year * key) % 3]) for year in range(2000, 2006) for key in range(60) if (year + key * key) % 4]
    db = duckdb.connect()
    db.execute("create table snapshots (release int, key bigint, value text)")
    db.executemany("insert into snapshots values (?, ?, ?)", made)
    found = release_changes(spark.createDataFrame(made, "release int, key long, value string"), ["key"], ["value"])
    assert rows(found) == sorted(db.sql(RELEASE_CHANGES_SQL).fetchall(), key=repr)
