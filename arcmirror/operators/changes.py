"""Differences between consecutive releases of a keyed table.

Each release is a full snapshot.  A record of one release is compared with the
record of the same key in the release before, and the absence of either is a
difference too.  Every row is sent once as the new state of its own release and
once as the old state of the next one, so one shuffle on (release, key) brings
both together, and no key's whole history meets in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import bounded_broadcast


def release_changes(snapshots: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """What each release added, removed or changed against the closest earlier one.

    ``snapshots`` has a column ``release`` (any type with an order), ``keys``, which
    identify a record within its release, and ``values``.  Returns ``release`` (the
    later one), the keys, ``change`` ('added', 'removed' or 'changed'), and each
    value as ``old_<name>`` and ``new_<name>``, null where the record is absent.  A
    null value equals only null.  The first release has nothing to be compared
    with.  Rows that repeat a key within a release count as one record, that of the
    greatest values.
    """
    order = Window.orderBy("release")
    names = snapshots.select("release").where("release is not null").distinct()
    steps = bounded_broadcast(names.select("release", F.lead("release").over(order).alias("next"), F.lag("release").over(order).alias("before")))
    record = F.struct(*values)
    rows = snapshots.join(steps, "release").select(*keys, F.explode(F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("release")).alias("release"), record.alias("new"), F.lit(None).alias("old")),
        F.struct(F.col("next").alias("release"), F.lit(None).alias("new"), record.alias("old")))).alias("side")) \
        .select(*keys, "side.*").where("release is not null")
    pairs = rows.groupBy("release", *keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return pairs.withColumn("change", change).where("change is not null").select(
        "release", *keys, "change", *[F.col(f"old.{v}").alias(f"old_{v}") for v in values],
        *[F.col(f"new.{v}").alias(f"new_{v}") for v in values])


def apply_changes(previous: DataFrame, changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The records (``keys`` and ``values``) of a release, from those of the release
    before and the changes between both."""
    touched = changes.select(*[F.col(k).alias(f"changed_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"changed_{k}"))
    kept = previous.select(*keys, *values).join(touched, same, "left_anti")
    return kept.unionByName(changes.where("change <> 'removed'").select(*keys, *[F.col(f"new_{v}").alias(v) for v in values]))


# --- Reference SQL (DuckDB) -------------------------------------------------

#: Over a table ``snapshots`` (release, key, value).
RELEASE_CHANGES_SQL = """
WITH steps AS (
    SELECT release, lag(release) OVER (ORDER BY release) AS before FROM (SELECT DISTINCT release FROM snapshots)
),
later AS (SELECT s.*, t.before FROM snapshots s JOIN steps t USING (release) WHERE t.before IS NOT NULL),
earlier AS (SELECT t.release, s.key, s.value FROM snapshots s JOIN steps t ON t.before = s.release)
SELECT release, key,
       CASE WHEN e.key IS NULL THEN 'added' WHEN l.key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.value AS old_value, l.value AS new_value
FROM later l FULL JOIN earlier e USING (release, key)
WHERE e.key IS NULL OR l.key IS NULL OR e.value IS DISTINCT FROM l.value
"""
