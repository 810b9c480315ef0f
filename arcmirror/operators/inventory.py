"""The mirror's inventory: which relative paths already exist under each
root's download folder, and how they compare with the plan and the host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import file_name, folder_prefix, folder_prefixes
from .common import bounded_broadcast
from .manifest import GOOD_PAGES_CTE, VALID_ROOTS, manifest_cte, root_directory_rows
from .planning import PLAN_CTE, PLAN_SELECT, TASK_KEY, conflict_losers, safe_tasks
from .roots import valid_roots
from .snapshots import latest_good_pages

def scan_inventory(listing: DataFrame, roots: DataFrame) -> DataFrame:
    """For each valid root, the relative paths a storage listing holds under
    its download folder.

    A listing row belongs to a root when its path starts with the root's
    folder prefix and is longer; rel_path is the rest minus one trailing
    '/'.  Every entry counts (folders, empty, partial and dot/underscore
    files).  Columns: root_id, rel_path, is_dir (any entry is a folder),
    size_bytes (largest size, null when all are folders).

    The prefix test is an equi-join between each path's folder prefixes and
    the roots' prefixes; the roots side is broadcast after a row-count check
    because the busiest root's prefix is a hot key.
    """
    prefixes = bounded_broadcast(valid_roots(roots).select(
        "root_id", folder_prefix(F.col("download_dir")).alias("prefix")))
    entries = listing.select("path", "is_dir", "size_bytes",
                             F.explode(folder_prefixes(F.col("path"))).alias("prefix"))
    matched = entries.join(prefixes, "prefix")
    rest = F.expr("substring(path, length(prefix) + 1)")
    rel = F.regexp_replace(rest, r"/\z", "")
    return matched.select("root_id", rel.alias("rel_path"), "is_dir", "size_bytes") \
        .groupBy("root_id", "rel_path").agg(
            F.bool_or("is_dir").alias("is_dir"), F.max("size_bytes").alias("size_bytes"))


def stale_mirror_files(tasks: DataFrame, listing: DataFrame, roots: DataFrame, served: DataFrame) -> DataFrame:
    """Stored files older than the host's copy: changed upstream since they
    were mirrored, so existence checks keep a stale file.

    For each planned (root_id, rel_path) the first task in discovery order
    gives the URL; the stored file's time is the latest ``modified_at`` of
    its non-folder listing entries.  One row when that time is before the
    host's ``last_modified``.  Columns: root_id, rel_path, file_url,
    modified_at, last_modified.
    """
    prefixes = bounded_broadcast(valid_roots(roots).select(
        "root_id", folder_prefix(F.col("download_dir")).alias("prefix")))
    files = listing.where(~F.col("is_dir")).select(
        "path", "modified_at", F.explode(folder_prefixes(F.col("path"))).alias("prefix")).join(prefixes, "prefix")
    stored = files.select("root_id", F.expr("substring(path, length(prefix) + 1)").alias("rel_path"),
                          "modified_at").groupBy("root_id", "rel_path").agg(F.max("modified_at").alias("modified_at"))
    first = tasks.groupBy("root_id", "rel_path").agg(
        F.min_by("file_url", F.struct("dir_pos", "file_pos")).alias("file_url"))
    hosted = served.select("file_url", "last_modified")
    return first.join(stored, ["root_id", "rel_path"]).join(hosted, "file_url") \
        .where(F.col("modified_at") < F.col("last_modified")) \
        .select("root_id", "rel_path", "file_url", "modified_at", "last_modified")


def skip_existing(tasks: DataFrame, inventory: DataFrame) -> DataFrame:
    """Tasks whose (root_id, rel_path) the inventory does not hold.

    Existence only: a folder, an empty or a partial file counts as present.
    """
    kept = tasks.join(inventory.select("root_id", "rel_path"), ["root_id", "rel_path"], "left_anti")
    return kept.select(*tasks.columns)


def inventory_reconcile(tasks: DataFrame, inventory: DataFrame) -> DataFrame:
    """Planned paths against stored ones: 'present', 'missing' or 'orphan'
    (a stored non-folder no task plans).  Unplanned folders are left out.

    Columns: root_id, rel_path, state, tasks.
    """
    planned = safe_tasks(tasks).groupBy("root_id", "rel_path").agg(F.count(F.lit(1)).alias("tasks"))
    held = inventory.select("root_id", "rel_path", F.col("is_dir").alias("held_dir"), F.lit(True).alias("held"))
    both = planned.join(held, ["root_id", "rel_path"], "full")
    state = (F.when(F.col("tasks").isNotNull() & F.col("held").isNotNull(), "present")
             .when(F.col("tasks").isNotNull(), "missing")
             .when(~F.col("held_dir"), "orphan"))
    return both.select("root_id", "rel_path", state.alias("state"),
                       F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks")) \
        .where(F.col("state").isNotNull())


def size_mismatches(tasks: DataFrame, inventory: DataFrame, served: DataFrame) -> DataFrame:
    """Stored files whose size differs from what the host serves.

    For each planned (root_id, rel_path) stored as a file, the first task in
    discovery order gives the URL; the host must serve it with a payload.
    expected_bytes is content_length, else the payload length.
    Columns: root_id, rel_path, file_url, size_bytes, expected_bytes.
    """
    first = tasks.groupBy("root_id", "rel_path").agg(
        F.min_by("file_url", F.struct("dir_pos", "file_pos")).alias("file_url"))
    files = inventory.where(~F.col("is_dir")).select("root_id", "rel_path", "size_bytes")
    hosted = served.where(F.col("payload").isNotNull()).select(
        "file_url", F.coalesce(F.col("content_length"), F.length("payload").cast("bigint")).alias("expected_bytes"))
    joined = first.join(files, ["root_id", "rel_path"]).join(hosted, "file_url")
    return joined.where(~F.col("size_bytes").eqNullSafe(F.col("expected_bytes"))) \
        .select("root_id", "rel_path", "file_url", "size_bytes", "expected_bytes")


def hosted_files(served: DataFrame) -> DataFrame:
    """What the host announces for each file that it serves: ``file_url``,
    ``expected_bytes`` and ``last_modified``."""
    return served.where(F.col("payload").isNotNull()).select(
        "file_url", F.coalesce(F.col("content_length"), F.length("payload").cast("bigint")).alias("expected_bytes"), "last_modified")


def bad_copies(tasks: DataFrame, roots: DataFrame, listing: DataFrame, hosted: DataFrame) -> DataFrame:
    """Tasks whose stored copy an existence check would keep although it is bad,
    with ``reason``: 'size' (not the size that the host announces) or 'stale'
    (older than the host's file).

    ``hosted`` has file_url, expected_bytes and last_modified.  Unsafe tasks, all
    but the first task of a destination, folders, and files that the host doesn't
    serve are left out."""
    first = safe_tasks(tasks).join(conflict_losers(tasks).select(*TASK_KEY), TASK_KEY, "left_anti")
    files = scan_inventory(listing, roots).where(~F.col("is_dir")).select("root_id", "rel_path", "size_bytes")
    times = listing.where(~F.col("is_dir")).groupBy(F.col("path").alias("destination")).agg(F.max("modified_at").alias("stored_at"))
    joined = first.join(files, ["root_id", "rel_path"]).join(hosted.select("file_url", "expected_bytes", "last_modified"), "file_url") \
        .join(times, "destination", "left")
    reason = F.when(~F.col("size_bytes").eqNullSafe(F.col("expected_bytes")) | F.col("size_bytes").isNull(), "size") \
        .when(F.col("stored_at") < F.col("last_modified"), "stale")
    return joined.withColumn("reason", reason).where("reason is not null").select(*tasks.columns, "reason")


def withdrawn_files(roots: DataFrame, pages: DataFrame, listing: DataFrame, suffix: str = ".parquet") -> DataFrame:
    """Stored files that the archive no longer offers, safe to remove.

    A file counts only if every directory that is mirrored into its folder, of
    whatever root, has a good, non-empty listing fetched after the file was
    written, and none of these listings links a file of that name.  A failed or old
    listing thus never condemns a file, and neither does a changed keyword filter.
    Columns: path, size_bytes.
    """
    good = latest_good_pages(pages.where("html <> ''"))
    dirs = root_directory_rows(valid_roots(roots).select("root_id", "base_url", "download_dir"), good) \
        .where(~F.array_contains(F.split("directory", "/"), ".."))
    folder = F.concat(folder_prefix(F.col("download_dir")), F.when(F.col("directory") == "", "").otherwise(F.concat("directory", F.lit("/"))))
    listed = dirs.select("dir_url", folder.alias("folder")).distinct().join(
        good.select(F.col("url").alias("dir_url"), "fetched_at", "hrefs"), "dir_url", "left")
    folders = listed.groupBy("folder").agg(F.min("fetched_at").alias("listed_at"), F.count(F.when(F.col("fetched_at").isNull(), 1)).alias("missing")) \
        .where("missing = 0")
    offered = listed.select("folder", F.explode("hrefs").alias("href")).where("href is not null") \
        .select("folder", file_name(F.col("href")).alias("name")).distinct()
    name = file_name(F.col("path"))
    files = listing.where(~F.col("is_dir") & F.col("path").endswith(suffix) & ~name.startswith(".")).groupBy("path").agg(
        F.max("size_bytes").alias("size_bytes"), F.max("modified_at").alias("modified_at")) \
        .withColumn("name", name).withColumn("folder", F.expr("substring(path, 1, length(path) - length(name))"))
    return files.join(folders, "folder").where("listed_at > modified_at").join(offered, ["folder", "name"], "left_anti").select("path", "size_bytes")


def leftover_temp_files(inventory: DataFrame) -> DataFrame:
    """Stored files (not folders) whose name starts with '.': temporary files
    of interrupted transfers.  Columns: root_id, rel_path, size_bytes."""
    name = F.substring_index(F.col("rel_path"), "/", -1)
    return inventory.where(~F.col("is_dir") & name.startswith(".")).select("root_id", "rel_path", "size_bytes")


def mirror_progress_by_directory(tasks: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per root and remote directory: planned files, how many the mirror
    holds (as file or folder) and how many are missing.  Repeated tasks
    count once.  Columns: root_id, directory, files, present, missing."""
    planned = safe_tasks(tasks).select("root_id", "directory", "rel_path").distinct()
    held = inventory.select("root_id", "rel_path", F.lit(1).alias("held"))
    counted = planned.join(held, ["root_id", "rel_path"], "left").groupBy("root_id", "directory").agg(
        F.count(F.lit(1)).alias("files"), F.count("held").alias("present"))
    return counted.withColumn("missing", F.col("files") - F.col("present"))


# --- Reference SQL (DuckDB) -------------------------------------------------

INVENTORY_CTE = f"""{PLAN_CTE},
prefixed AS (
    SELECT root_id, CASE WHEN ends_with(download_dir, '/') THEN download_dir ELSE download_dir || '/' END AS prefix
    FROM archive_roots WHERE {{valid}}
),
inv AS (
    SELECT r.root_id, regexp_replace(substr(l.path, length(r.prefix) + 1), '/$', '') AS rel_path,
           bool_or(l.is_dir) AS is_dir, max(l.size_bytes) AS size_bytes
    FROM mirror_listing l JOIN prefixed r ON starts_with(l.path, r.prefix) AND length(l.path) > length(r.prefix)
    GROUP BY ALL
)"""

INVENTORY_CTE = INVENTORY_CTE.replace("{valid}", VALID_ROOTS)

SCAN_INVENTORY_SQL = f"""
WITH {INVENTORY_CTE}
SELECT root_id, rel_path, is_dir, size_bytes FROM inv
"""

SKIP_EXISTING_SQL = f"""
WITH {INVENTORY_CTE}
SELECT {PLAN_SELECT} FROM plan p
WHERE NOT EXISTS (SELECT 1 FROM inv i WHERE i.root_id = p.root_id AND i.rel_path = p.rel_path)
"""

PENDING_TRANSFERS_SQL = f"""
WITH {INVENTORY_CTE}
SELECT {PLAN_SELECT} FROM safe p
WHERE NOT EXISTS (SELECT 1 FROM inv i WHERE i.root_id = p.root_id AND i.rel_path = p.rel_path)
  AND NOT EXISTS (SELECT 1 FROM conflicts c WHERE NOT c.winner AND c.root_id = p.root_id
                  AND c.dir_pos = p.dir_pos AND c.file_pos = p.file_pos)
"""

INVENTORY_RECONCILE_SQL = f"""
WITH {INVENTORY_CTE},
planned AS (SELECT root_id, rel_path, count(*) AS tasks FROM safe GROUP BY ALL)
SELECT coalesce(p.root_id, i.root_id) AS root_id, coalesce(p.rel_path, i.rel_path) AS rel_path,
       CASE WHEN p.tasks IS NOT NULL AND i.rel_path IS NOT NULL THEN 'present'
            WHEN p.tasks IS NOT NULL THEN 'missing' ELSE 'orphan' END AS state,
       coalesce(p.tasks, 0) AS tasks
FROM planned p FULL JOIN inv i ON p.root_id = i.root_id AND p.rel_path = i.rel_path
WHERE p.tasks IS NOT NULL OR NOT i.is_dir
"""

SIZE_MISMATCHES_SQL = f"""
WITH {INVENTORY_CTE},
first AS (SELECT root_id, rel_path, arg_min(file_url, (dir_pos, file_pos)) AS file_url FROM plan GROUP BY ALL)
SELECT f.root_id, f.rel_path, f.file_url, i.size_bytes,
       coalesce(s.content_length, octet_length(s.payload)) AS expected_bytes
FROM first f JOIN inv i ON i.root_id = f.root_id AND i.rel_path = f.rel_path AND NOT i.is_dir
JOIN served_files s ON s.file_url = f.file_url AND s.payload IS NOT NULL
WHERE i.size_bytes IS DISTINCT FROM coalesce(s.content_length, octet_length(s.payload))
"""

LEFTOVER_TEMP_FILES_SQL = f"""
WITH {INVENTORY_CTE}
SELECT root_id, rel_path, size_bytes FROM inv
WHERE NOT is_dir AND starts_with(regexp_extract(rel_path, '[^/]*$'), '.')
"""

MIRROR_PROGRESS_BY_DIRECTORY_SQL = f"""
WITH {INVENTORY_CTE},
planned AS (SELECT DISTINCT root_id, directory, rel_path FROM safe)
SELECT p.root_id, p.directory, count(*) AS files, count(i.rel_path) AS present,
       count(*) - count(i.rel_path) AS missing
FROM planned p LEFT JOIN inv i ON i.root_id = p.root_id AND i.rel_path = p.rel_path
GROUP BY ALL
"""

STALE_MIRROR_FILES_SQL = f"""
WITH {INVENTORY_CTE},
first AS (SELECT root_id, rel_path, arg_min(file_url, (dir_pos, file_pos)) AS file_url FROM plan GROUP BY ALL),
stored AS (
    SELECT r.root_id, substr(l.path, length(r.prefix) + 1) AS rel_path, max(l.modified_at) AS modified_at
    FROM mirror_listing l JOIN prefixed r ON starts_with(l.path, r.prefix) AND length(l.path) > length(r.prefix)
    WHERE NOT l.is_dir GROUP BY ALL
)
SELECT f.root_id, f.rel_path, f.file_url, s.modified_at, h.last_modified
FROM first f JOIN stored s USING (root_id, rel_path) JOIN served_files h ON h.file_url = f.file_url
WHERE s.modified_at < h.last_modified
"""

BAD_COPIES_SQL = f"""
WITH {INVENTORY_CTE},
firsts AS (
    SELECT * FROM safe s WHERE NOT EXISTS (
        SELECT 1 FROM conflicts c WHERE NOT c.winner AND c.root_id = s.root_id AND c.dir_pos = s.dir_pos AND c.file_pos = s.file_pos)
),
times AS (SELECT path, max(modified_at) AS stored_at FROM mirror_listing WHERE NOT is_dir GROUP BY path)
SELECT root_id, rel_path, file_url, CASE WHEN bad THEN 'size' ELSE 'stale' END AS reason
FROM (SELECT f.root_id, f.rel_path, f.file_url, t.stored_at < h.last_modified AS old,
             i.size_bytes IS NULL OR i.size_bytes <> coalesce(h.content_length, octet_length(h.payload)) AS bad
      FROM firsts f JOIN inv i ON i.root_id = f.root_id AND i.rel_path = f.rel_path AND NOT i.is_dir
      JOIN served_files h ON h.file_url = f.file_url AND h.payload IS NOT NULL
      LEFT JOIN times t ON t.path = f.destination)
WHERE bad OR old
"""

WITHDRAWN_FILES_SQL = f"""
WITH {manifest_cte(VALID_ROOTS, GOOD_PAGES_CTE.replace("html IS NOT NULL", "html <> ''"))},
listed AS (
    SELECT CASE WHEN ends_with(d.download_dir, '/') THEN d.download_dir ELSE d.download_dir || '/' END
           || CASE WHEN d.directory = '' THEN '' ELSE d.directory || '/' END AS folder, g.page_id, g.fetched_at
    FROM dirs d LEFT JOIN good g ON g.url = d.dir_url
    WHERE NOT list_contains(string_split(d.directory, '/'), '..')
),
files AS (
    SELECT DISTINCT path, size_bytes, modified_at, regexp_extract(path, '[^/]*$') AS name,
           regexp_replace(path, '[^/]*$', '') AS folder
    FROM mirror_listing WHERE NOT is_dir AND ends_with(path, '.parquet')
)
SELECT path, size_bytes FROM files f
WHERE NOT starts_with(name, '.') AND EXISTS (SELECT 1 FROM listed l WHERE l.folder = f.folder)
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.folder = f.folder AND (l.page_id IS NULL OR l.fetched_at <= f.modified_at))
  AND NOT EXISTS (SELECT 1 FROM listed l JOIN links a ON a.page_id = l.page_id
                  WHERE l.folder = f.folder AND regexp_extract(a.href, '[^/]*$') = f.name)
"""
