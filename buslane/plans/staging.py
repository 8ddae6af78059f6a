"""Intermediate results kept as tables in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from buslane.session import state_root
from buslane.sources.versioned import new_run_id


def staged(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new folder of their own and read back.

    Later steps read the table instead of repeating the work, and a lost
    executor costs a few task retries, not the steps before. The folder is
    left for the storage's retention rules to remove.
    """
    path = state_root(df.sparkSession, f"staging/{name}/{new_run_id()}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """As staged(), but kept in buckets by `key`: rows that a later join or group brings together are not shuffled again."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    path = state_root(spark, f"staging/{name}/{new_run_id()}")
    df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).option("path", path).saveAsTable(table)
    kept = spark.table(table)
    # Only the session's catalog has buckets. The name is no longer needed; the files stay, as they lie outside the warehouse.
    spark.sql(f"DROP TABLE {table}")
    return kept
