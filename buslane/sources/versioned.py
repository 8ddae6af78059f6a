"""Table sets published atomically: versioned folders plus a committed manifest.

A job writes each table of a set into a new folder of its own run
(`<root>/<run_id>/<table>`), using Spark's output commit protocol, and only
then writes the run's manifest (`<root>/_manifests/<run_id>`), itself a
one-row Spark write. Readers resolve a set through the newest committed
manifest, so

* readers never see a half-written set: the previous version stays
  current until the new manifest is committed;
* a run that stops part way leaves folders that no manifest names; they
  are never read, and the rerun writes a complete new version;
* an executor lost mid-write only retries tasks; uncommitted task output
  is discarded by the commit protocol.

Runs are named by UTC time to the microsecond, so newer runs sort later.
The store never deletes anything: superseded versions stay where they are
for audit or roll-back and are removed by the data platform's retention.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether a file or folder exists, asked of the session's Hadoop file system.

    None when the file system cannot be reached from Python (for example over
    Spark Connect); callers then read and handle a missing path themselves.
    """
    try:
        jvm = spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(target))
    except Exception:
        return None


_LAST_RUN_MICROS = [0]
_RUN_ID_LOCK = threading.Lock()


def new_run_id() -> str:
    """A run name that sorts after every earlier one: UTC time to the microsecond.

    Within one process the time is forced to increase, so two runs started
    in the same microsecond still sort in start order; a random suffix keeps
    names from different processes apart.
    """
    with _RUN_ID_LOCK:
        now = max(time.time_ns() // 1000, _LAST_RUN_MICROS[0] + 1)
        _LAST_RUN_MICROS[0] = now
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000))
    return f"{stamp}.{now % 1_000_000:06d}-{uuid.uuid4().hex[:8]}"


# Whole tables are written once and kept, so they are packed tighter than Spark does by default.
PACKED = {"compression": "zstd"}


@dataclass
class TableSet:
    """One named set of tables (clean, published, reports, ...) under a root folder."""

    spark: SparkSession
    root: str

    def table_path(self, run_id: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{run_id}/{table}"

    def write(self, run_id: str, table: str, df: DataFrame, fmt: str = "parquet", **options) -> str:
        """Write one table of a run; fails if that run already wrote it."""
        path = self.table_path(run_id, table)
        packed = PACKED if fmt == "parquet" else {}
        df.write.mode("errorifexists").format(fmt).options(**{**packed, **options}).save(path)
        return path

    def commit(self, run_id: str, tables: dict[str, str], info: dict | None = None) -> None:
        """Make a run's tables the current version of the set, all at once."""
        manifest = json.dumps({"run_id": run_id, "tables": tables, "info": info or {}})
        row = self.spark.createDataFrame([(run_id, manifest)], "run_id string, manifest string")
        row.coalesce(1).write.mode("errorifexists").json(f"{self.root.rstrip('/')}/_manifests/{run_id}")

    def manifest(self) -> dict | None:
        """The newest committed manifest, or None when the set was never committed."""
        pattern = f"{self.root.rstrip('/')}/_manifests/*/part-*"
        if path_exists(self.spark, f"{self.root.rstrip('/')}/_manifests") is False:
            return None
        try:
            rows = (
                self.spark.read.schema("run_id string, manifest string")
                .json(pattern)
                .orderBy(F.desc("run_id"))
                .limit(1)
                .collect()
            )
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise
        return json.loads(rows[0]["manifest"]) if rows else None

    def current(self) -> dict[str, str]:
        m = self.manifest()
        if m is None:
            raise LookupError(f"no committed version under {self.root}")
        return m["tables"]

    def read(self, table: str, fmt: str = "parquet", **options) -> DataFrame:
        return self.spark.read.format(fmt).options(**options).load(self.current()[table])
