"""Spark session settings and the shared state folder used by mirror jobs.

Jobs that perform I/O (page fetches, transfers, streaming upserts) store
their results once in a *run folder* so that later actions re-read the
stored table instead of repeating the side effects.  Run folders live under
the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC timestamps and adaptive execution with
#: skew-join splitting (one archive host can hold a third of all rows).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.speculation": "false",
}


def build_session(master: str | None = None, app_name: str = "arcmirror",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect.

    The master and the number of shuffle partitions are left to the cluster's
    own settings unless given."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because executors write run
    state there.  In local mode, where every executor shares the driver's
    disk, a fresh folder is created and registered when it is unset.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    folder = tempfile.mkdtemp(prefix="arcmirror-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique run folder under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/arcmirror-runs/{label}-{uuid.uuid4().hex[:12]}"


def ship_code() -> None:
    """Send this package's code with every Python task (pickled by value),
    so executors run the I/O stages without the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def stored(df, spark: SparkSession, label: str):
    """``df`` written once as a table in a new run folder and read back:
    cuts the lineage of an intermediate that several branches read, in one
    pass (a reliable RDD checkpoint would compute it twice)."""
    path = f"{new_run_dir(spark, label)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
