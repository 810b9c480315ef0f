"""Registered archive roots: validating their mirror settings and finding
roots registered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The six settings a root needs before any mirror run.
SETTINGS = ("base_url", "num_workers", "download_dir", "file_filter", "timeout_s", "retries")


def check_roots(roots: DataFrame) -> DataFrame:
    """All root rows with ``valid`` and ``reason`` added.

    A root is invalid with reason 'missing_setting' when any of the six
    settings is null, else with 'bad_num_workers' when num_workers < 1.
    Nothing else is checked.
    """
    missing = F.lit(False)
    for name in SETTINGS:
        missing = missing | F.col(name).isNull()
    reason = F.when(missing, "missing_setting").when(F.col("num_workers") < 1, "bad_num_workers")
    return roots.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_roots(roots: DataFrame) -> DataFrame:
    """One row per root: root_id, valid, reason."""
    return check_roots(roots).select("root_id", "valid", "reason")


def valid_roots(roots: DataFrame) -> DataFrame:
    """The root rows whose settings pass ``check_roots``."""
    return check_roots(roots).where("valid").drop("valid", "reason")


def rejected_roots(roots: DataFrame) -> DataFrame:
    """The quarantine: rejected root rows with their reason."""
    return check_roots(roots).where(~F.col("valid")).drop("valid")


def duplicate_roots(roots: DataFrame) -> DataFrame:
    """Roots whose exact base_url is registered more than once.

    Columns: root_id, base_url, first_root_id (earliest registered_at, ties
    to the smallest root_id), copies (rows sharing the base_url).
    """
    groups = roots.groupBy("base_url").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("root_id", F.struct("registered_at", "root_id")).alias("first_root_id"),
    ).where(F.col("copies") > 1)
    return roots.select("root_id", "base_url").join(groups, "base_url") \
        .select("root_id", "base_url", "first_root_id", "copies")


# --- Reference SQL (DuckDB) -------------------------------------------------

VALID_ROOTS_SQL = """
SELECT * FROM archive_roots
WHERE base_url IS NOT NULL AND num_workers IS NOT NULL AND download_dir IS NOT NULL
  AND file_filter IS NOT NULL AND timeout_s IS NOT NULL AND retries IS NOT NULL AND num_workers >= 1
"""

VALIDATE_ROOTS_SQL = """
SELECT root_id,
       reason IS NULL AS valid, reason
FROM (SELECT root_id,
             CASE WHEN base_url IS NULL OR num_workers IS NULL OR download_dir IS NULL
                       OR file_filter IS NULL OR timeout_s IS NULL OR retries IS NULL THEN 'missing_setting'
                  WHEN num_workers < 1 THEN 'bad_num_workers' END AS reason
      FROM archive_roots)
"""

DUPLICATE_ROOTS_SQL = """
SELECT r.root_id, r.base_url, g.first_root_id, g.copies
FROM archive_roots r
JOIN (SELECT base_url, count(*) AS copies, arg_min(root_id, (registered_at, root_id)) AS first_root_id
      FROM archive_roots GROUP BY base_url HAVING count(*) > 1) g USING (base_url)
"""
