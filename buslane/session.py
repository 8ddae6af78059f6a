"""Session settings the jobs rely on, and where they keep intermediate state.

On a cluster the session is created by the platform; jobs only read its
settings. `local_session` is for running on one machine (tests, notebooks).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: adaptive execution (runtime broadcast of small
# sides, partition coalescing, skew splitting) and no time zone applied to
# the zone-less times in the data.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, scratch_dir: str | None = None,
                  app_name: str = "buslane") -> SparkSession:
    """A local session for one machine; scratch_dir holds the warehouse and checkpoints."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    if scratch_dir:
        builder = builder.config("spark.sql.warehouse.dir", f"{scratch_dir}/warehouse")
        builder = builder.config("spark.checkpoint.dir", f"{scratch_dir}/checkpoints")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark


def _shared_folder(spark: SparkSession) -> str:
    """`spark.checkpoint.dir`; on a single machine the warehouse folder when that is unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def state_root(spark: SparkSession, name: str) -> str:
    """Folder for a job's durable state (stream checkpoints, staged versions) in shared storage."""
    return f"{_shared_folder(spark).rstrip('/')}/buslane/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext's checkpoint folder, set from the session's settings if it has none.

    Uses `spark.checkpoint.dir` when configured, else a folder under the
    warehouse; an existing checkpoint folder is never replaced.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or state_root(spark, "checkpoints")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()
