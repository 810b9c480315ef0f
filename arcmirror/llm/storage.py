"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arcmirror import session

SETTINGS = {
    # Removes a query's shuffle files when it ends, so a job's disk use is its
    # largest step instead of the sum of all.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Long texts would otherwise reach Python in batches of any size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back:
    later steps survive lost executors without computing it again."""
    spark = df.sparkSession
    before = {key: spark.conf.get(key) for key in SETTINGS}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        return session.stored(df, spark, label)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
