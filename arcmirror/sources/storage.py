"""Mirror storage: where downloaded files land, and what is already there.

``Storage`` resolves mirror URIs (``hdfs:///m/x``, ``s3a://bucket/p``, local
paths) to a filesystem.  Without a mount it uses ``pyarrow.fs`` for the URI's
scheme.  With a mount, every URI is rebased under one shared folder as
``<mount>/<scheme>/<authority or _>/<path>`` -- handy for staging a mirror,
for dry runs and for tests, while the URIs in plans, ledgers and listings
stay exactly as configured.

Instances hold only the mount string, so they pickle cheaply to executors;
filesystem objects are created where they are used.

Writes are atomic: bytes go to a unique dot-prefixed temporary file in the
destination folder, which is renamed over the destination only after the
whole body arrived.  A failed or interrupted transfer never leaves a
partial file under the destination name.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

_SCHEME = re.compile(r"^([a-zA-Z][a-zA-Z0-9+.-]*)://([^/]*)(.*)$")
_LOCAL = re.compile(r"^file:(?://(?:localhost)?(?=/))?(?=/)")


def local_folder(uri: str) -> str | None:
    """The path that a plain path or ``file:`` URI names; None for other schemes."""
    path = _LOCAL.sub("", uri)
    return None if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/", path) else path


def resolve(uri: str):
    """The ``pyarrow.fs`` filesystem of a path or URI, and the path in it."""
    from pyarrow import fs as pafs
    path = local_folder(uri)
    if path is not None:
        return pafs.LocalFileSystem(), os.path.abspath(path)
    return pafs.FileSystem.from_uri("s3://" + uri[len("s3a://"):] if uri.startswith("s3a://") else uri)


class ShortBody(IOError):
    """The body ended before the announced length."""


class Storage:
    def __init__(self, mount: str | None = None):
        self.mount = mount.rstrip("/") if mount else None

    # -- resolving ---------------------------------------------------------
    def local_path(self, uri: str) -> str | None:
        """The local path of ``uri`` under the mount (None without a mount, or
        when the mount is on another kind of filesystem)."""
        return local_folder(self.rebased(uri)) if self.mount is not None else None

    def rebased(self, uri: str) -> str:
        """``uri`` under the mount, or as it is without one."""
        if self.mount is None:
            return uri
        m = _SCHEME.match(uri)
        if m:
            scheme, authority, path = m.groups()
            return f"{self.mount}/{scheme}/{authority or '_'}/{path.lstrip('/')}"
        return f"{self.mount}/_local/{uri.lstrip('/')}"

    def _pyarrow(self, uri: str):
        return resolve(self.rebased(uri))

    # -- queries -----------------------------------------------------------
    def exists(self, uri: str) -> bool:
        local = self.local_path(uri)
        if local is not None:
            return os.path.lexists(local) or os.path.lexists(local.rstrip("/"))
        from pyarrow import fs as pafs
        filesystem, path = self._pyarrow(uri)
        return filesystem.get_file_info(path).type != pafs.FileType.NotFound

    def list_tree(self, folder_uri: str, recursive: bool = True
                  ) -> Iterator[tuple[str, bool, int | None, datetime]]:
        """Every entry below ``folder_uri`` (only its own entries when not
        ``recursive``) as (uri, is_dir, size, modified).

        Folder URIs end with '/', like a storage listing's folder rows.
        """
        prefix = folder_uri if folder_uri.endswith("/") else folder_uri + "/"
        local = self.local_path(prefix)
        if local is not None:
            if not os.path.isdir(local):
                return
            for dirpath, dirnames, filenames in os.walk(local):
                rel_dir = os.path.relpath(dirpath, local)
                rel_dir = "" if rel_dir == "." else rel_dir.replace(os.sep, "/") + "/"
                for d in dirnames:
                    st = os.lstat(os.path.join(dirpath, d))
                    yield prefix + rel_dir + d + "/", True, None, _mtime(st.st_mtime)
                for f in filenames:
                    st = os.lstat(os.path.join(dirpath, f))
                    yield prefix + rel_dir + f, False, st.st_size, _mtime(st.st_mtime)
                if not recursive:
                    return
            return
        from pyarrow import fs as pafs
        filesystem, path = self._pyarrow(prefix)
        base = path.rstrip("/") + "/"
        folders = [path]
        while folders:
            # One folder at a time: the listing of a whole tree may not fit in memory.
            for info in filesystem.get_file_info(pafs.FileSelector(folders.pop(), allow_not_found=True)):
                rel = info.path[len(base):] if info.path.startswith(base) else info.base_name
                is_dir = info.type == pafs.FileType.Directory
                mtime = info.mtime or datetime.now(timezone.utc)
                yield prefix + rel + ("/" if is_dir else ""), is_dir, None if is_dir else info.size, mtime
                if is_dir and recursive:
                    folders.append(info.path)

    def open_input(self, uri: str):
        """The stored file for random access (a ``pyarrow.NativeFile``)."""
        filesystem, path = self._pyarrow(uri)
        return filesystem.open_input_file(path)

    # -- writing -----------------------------------------------------------
    def makedirs(self, folder_uri: str) -> None:
        local = self.local_path(folder_uri)
        if local is not None:
            os.makedirs(local, exist_ok=True)
            return
        filesystem, path = self._pyarrow(folder_uri)
        filesystem.create_dir(path, recursive=True)

    def write_atomic(self, uri: str, chunks: Iterable[bytes], expected: int | None) -> int:
        """Write ``chunks`` to ``uri`` through a temporary file and rename.

        Raises ``ShortBody`` when ``expected`` is given and differs from the
        number of bytes received; the temporary file is then removed, as on
        any other error.  Returns the number of bytes written.
        """
        folder, name = uri.rsplit("/", 1) if "/" in uri else ("", uri)
        temp_uri = f"{folder}/.{name}.{uuid.uuid4().hex}.part" if folder else f".{name}.{uuid.uuid4().hex}.part"
        local = self.local_path(uri)
        if local is not None:
            return self._write_local(local, self.local_path(temp_uri), chunks, expected)
        filesystem, path = self._pyarrow(uri)
        _, temp_path = self._pyarrow(temp_uri)
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        written = 0
        try:
            with filesystem.open_output_stream(temp_path) as out:
                for chunk in chunks:
                    out.write(chunk)
                    written += len(chunk)
            _check_length(written, expected)
            filesystem.move(temp_path, path)
        except BaseException:
            try:
                filesystem.delete_file(temp_path)
            except OSError:
                pass
            raise
        return written

    @staticmethod
    def _write_local(path: str, temp: str, chunks: Iterable[bytes], expected: int | None) -> int:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        written = 0
        try:
            with open(temp, "wb") as out:
                for chunk in chunks:
                    out.write(chunk)
                    written += len(chunk)
            _check_length(written, expected)
            os.replace(temp, path)
        except BaseException:
            if os.path.lexists(temp):
                os.remove(temp)
            raise
        return written


def _check_length(written: int, expected: int | None) -> None:
    if expected is not None and written != expected:
        raise ShortBody(f"received {written} of {expected} bytes")


def _mtime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


#: Entries that a listing task passes on at a time.
LISTING_ROWS = 10_000
LISTING_SCHEMA = "path string, is_dir boolean, size_bytes long, modified_at timestamp"


def _list_partition(storage: Storage, recursive: bool, batches):
    import pyarrow as pa
    schema = pa.schema([("path", pa.string()), ("is_dir", pa.bool_()), ("size_bytes", pa.int64()),
                        ("modified_at", pa.timestamp("us", tz="UTC"))])
    for batch in batches:
        rows = []
        for folder in batch.column("folder").to_pylist():
            for path, is_dir, size, mtime in storage.list_tree(folder, recursive=recursive):
                rows.append({"path": path, "is_dir": is_dir, "size_bytes": size, "modified_at": mtime})
                if len(rows) == LISTING_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def storage_listing(folders, storage: Storage, partitions: int | None = None):
    """A live listing of everything below each folder URI of ``folders``
    (column ``folder``), in the schema of a stored mirror listing: path,
    is_dir, size_bytes, modified_at.

    Listing runs on executors in two levels, like the archive: each folder's
    own entries first, then every subfolder walked in its own task, so one
    large download folder is spread over many tasks.
    """
    from functools import partial

    from pyspark.sql import functions as F

    from ..session import ship_code
    spark = folders.sparkSession
    ship_code()
    n = max(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    distinct = folders.select("folder").where("folder IS NOT NULL").distinct().repartition(n, "folder")
    top = distinct.mapInArrow(partial(_list_partition, storage, False), LISTING_SCHEMA)
    subfolders = top.where(F.col("is_dir")).select(F.col("path").alias("folder")).repartition(n, "folder")
    below = subfolders.mapInArrow(partial(_list_partition, storage, True), LISTING_SCHEMA)
    return top.unionByName(below)
