"""Planning: where each manifest file lands, the per-run cap, unsafe paths,
destination conflicts and the tasks a run would transfer now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import destination, file_name, is_unsafe, rel_path
from .manifest import VALID_ROOTS, manifest_cte, manifest_with_settings
from .roots import valid_roots
from .snapshots import latest_good_pages

PLAN_COLUMNS = ["root_id", "dir_pos", "directory", "file_pos", "file_url",
                "file_name", "rel_path", "destination"]
TASK_KEY = ["root_id", "dir_pos", "file_pos"]


def plan_manifest(manifest: DataFrame) -> DataFrame:
    """Add file_name, rel_path and destination to manifest rows that carry
    their root's download_dir.  Repeated links give repeated tasks."""
    name = file_name(F.col("file_url"))
    return manifest.withColumn("file_name", name) \
        .withColumn("rel_path", rel_path(F.col("directory"), F.col("file_name"))) \
        .withColumn("destination", destination(F.col("download_dir"), F.col("rel_path")))


def planned_tasks(roots: DataFrame, pages: DataFrame) -> DataFrame:
    """Planned tasks of the valid roots from stored page fetches, with every
    root setting carried along for the transfer stage."""
    return plan_manifest(manifest_with_settings(valid_roots(roots), latest_good_pages(pages)))


def plan_destinations(roots: DataFrame, pages: DataFrame) -> DataFrame:
    """Every manifest file of a valid root with its place in the mirror."""
    return planned_tasks(roots, pages).select(*PLAN_COLUMNS)


def limit_tasks(tasks: DataFrame, n: int | None = 4) -> DataFrame:
    """The first ``n`` tasks overall in discovery order (all when n is None).

    Sort plus limit plans as a top-k (``TakeOrderedAndProject``): each
    partition keeps its first n rows and only those reach one task.
    """
    if n is None:
        return tasks
    return tasks.orderBy(*TASK_KEY).limit(max(int(n), 0))


def unsafe_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.where(is_unsafe(F.col("rel_path")))


def safe_tasks(tasks: DataFrame) -> DataFrame:
    return tasks.where(~is_unsafe(F.col("rel_path")))


def unsafe_destinations(tasks: DataFrame) -> DataFrame:
    """Tasks whose relative path would escape the download folder."""
    return unsafe_tasks(tasks).select("root_id", "dir_pos", "file_pos", "file_url", "rel_path")


def destination_conflicts(tasks: DataFrame) -> DataFrame:
    """Safe tasks sharing a destination string, one row per task.

    winner marks the first task in discovery order; resolution is 'transfer'
    for it, 'skipped' for the other tasks of its root and 'error' for tasks
    of other roots.  Columns: root_id, dir_pos, file_pos, destination,
    file_url, winner, resolution.
    """
    safe = safe_tasks(tasks).select("root_id", "dir_pos", "file_pos", "destination", "file_url")
    shared = safe.groupBy("destination").agg(
        F.count(F.lit(1)).alias("holders"),
        F.min(F.struct(*TASK_KEY)).alias("first")).where(F.col("holders") > 1)
    rows = safe.join(shared, "destination")
    winner = (F.col("root_id") == F.col("first.root_id")) & (F.col("dir_pos") == F.col("first.dir_pos")) \
        & (F.col("file_pos") == F.col("first.file_pos"))
    resolution = F.when(winner, "transfer").when(F.col("root_id") == F.col("first.root_id"), "skipped") \
        .otherwise("error")
    return rows.select("root_id", "dir_pos", "file_pos", "destination", "file_url",
                       winner.alias("winner"), resolution.alias("resolution"))


def conflict_losers(tasks: DataFrame) -> DataFrame:
    """Task keys that lose their destination, with the resolution."""
    return destination_conflicts(tasks).where(~F.col("winner")).select(*TASK_KEY, "resolution")


def pending_transfers(tasks: DataFrame, inventory: DataFrame) -> DataFrame:
    """Tasks an uncapped run would transfer now: safe, not present in the
    inventory, and first at their destination.  Keeps the input's columns."""
    from .inventory import skip_existing
    kept = skip_existing(safe_tasks(tasks), inventory)
    return kept.join(conflict_losers(tasks).select(*TASK_KEY), TASK_KEY, "left_anti").select(*tasks.columns)


# --- Reference SQL (DuckDB) -------------------------------------------------

PLAN_CTE = f"""{manifest_cte(VALID_ROOTS)},
named AS (SELECT *, regexp_extract(file_url, '[^/]*$') AS file_name FROM manifest),
plan AS (
    SELECT *, CASE WHEN ends_with(download_dir, '/') THEN download_dir ELSE download_dir || '/' END
              || rel_path AS destination
    FROM (SELECT *, CASE WHEN directory = '' THEN file_name ELSE directory || '/' || file_name END AS rel_path
          FROM named)
),
safe AS (
    SELECT * FROM plan
    WHERE NOT (starts_with(rel_path, '/') OR list_contains(string_split(rel_path, '/'), '..'))
),
conflicts AS (
    SELECT s.*, (s.root_id, s.dir_pos, s.file_pos) = (f.r, f.d, f.f) AS winner,
           CASE WHEN (s.root_id, s.dir_pos, s.file_pos) = (f.r, f.d, f.f) THEN 'transfer'
                WHEN s.root_id = f.r THEN 'skipped' ELSE 'error' END AS resolution
    FROM safe s JOIN (
        SELECT destination, arg_min(root_id, (root_id, dir_pos, file_pos)) AS r,
               arg_min(dir_pos, (root_id, dir_pos, file_pos)) AS d,
               arg_min(file_pos, (root_id, dir_pos, file_pos)) AS f
        FROM safe GROUP BY destination HAVING count(*) > 1) f USING (destination)
)"""

PLAN_SELECT = ("root_id, CAST(dir_pos AS INTEGER) AS dir_pos, directory, CAST(file_pos AS INTEGER) AS file_pos, "
               "file_url, file_name, rel_path, destination")

PLAN_DESTINATIONS_SQL = f"""
WITH {PLAN_CTE}
SELECT {PLAN_SELECT} FROM plan
"""

LIMIT_TASKS_SQL = f"""
WITH {PLAN_CTE}
SELECT {PLAN_SELECT} FROM plan ORDER BY root_id, dir_pos, file_pos LIMIT 4
"""

UNSAFE_DESTINATIONS_SQL = f"""
WITH {PLAN_CTE}
SELECT root_id, CAST(dir_pos AS INTEGER) AS dir_pos, CAST(file_pos AS INTEGER) AS file_pos, file_url, rel_path
FROM plan WHERE starts_with(rel_path, '/') OR list_contains(string_split(rel_path, '/'), '..')
"""

DESTINATION_CONFLICTS_SQL = f"""
WITH {PLAN_CTE}
SELECT root_id, CAST(dir_pos AS INTEGER) AS dir_pos, CAST(file_pos AS INTEGER) AS file_pos,
       destination, file_url, winner, resolution
FROM conflicts
"""
