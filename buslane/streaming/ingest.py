"""Continuous cleaning of trip reports and head counts as files arrive.

A Structured Streaming file source reads new Parquet files of one table
from a landing folder; each micro-batch is handled by `foreachBatch`:

1. missing-value tokens are read as null and exact copies inside the
   batch are dropped;
2. copies of rows seen in earlier batches are dropped by an anti join
   against the ledger of raw rows already accepted. Exact copies share
   `logged_at`, so only the ledger partitions of the batch's logging days
   are read;
3. the batch's new raw rows are written to the ledger, then split by the
   table's cleaning rules into clean rows and rejected rows (with reason),
   each written to its own table;
4. optional per-batch aggregates (hourly delay, route-day load) are
   written beside them.

Every output is partitioned by batch id and written with dynamic partition
overwrite. Spark's checkpoint records which files form which batch, so
after a stop the last batch is replayed with the same files and rewrites
exactly its own partitions: nothing is lost and nothing repeated. The
anti join only looks at batches before the current one, which keeps the
replay idempotent. No row is dropped for arriving late.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buslane.functions.parse import hour_start
from buslane.operators.cleaning import load_verdicts, trip_verdicts
from buslane.sources.raw import with_null_tokens
from buslane.sources.versioned import path_exists
from buslane.tables import SPECS

RAW_TYPES = {
    "trips": "trip_id bigint, route_id bigint, scheduled_time string, actual_time string, "
    "delay_minutes string, logged_at timestamp_ntz",
    "passenger_load": "load_id bigint, trip_id bigint, stop_id bigint, passenger_count string, "
    "logged_at timestamp_ntz",
}
VERDICTS = {"trips": trip_verdicts, "passenger_load": load_verdicts}
# How far behind the newest scheduled time a trip may be and still count (hourly delay).
LATENESS_DAYS = 30
# Files of one batch are cleaned side by side; more than these wait for the next batch.
FILES_PER_BATCH = 1000


def _missing(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    if path_exists(spark, path) is False:
        return None
    try:
        # With a schema given, a missing folder fails here, at load time.
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if _missing(err):
            return None
        raise


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    df = _read(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def _overwrite_partitions(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


@dataclass
class IngestStream:
    """One table's continuous ingestion into clean, reject and ledger tables under root."""

    spark: SparkSession
    table: str
    root: str
    extra: list[Callable[[DataFrame, int], None]] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return list(SPECS[self.table].columns)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def ledger_schema(self) -> str:
        return RAW_TYPES[self.table] + ", row_hash bigint, batch_id bigint, log_date date"

    def handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        cols = self.columns
        raw = with_null_tokens(batch.select(*cols)).dropDuplicates()
        raw = raw.withColumns(
            {"row_hash": F.xxhash64(*cols), "log_date": F.col("logged_at").cast("date")}
        )
        # The batch's logging days: a handful of dates, never more than the calendar.
        days = [r[0] for r in raw.select("log_date").distinct().collect()]
        ledger = _read(self.spark, self.path("ledger"), self.ledger_schema())
        if ledger is not None and days:
            seen = ledger.where((F.col("batch_id") < batch_id) & F.col("log_date").isin(days))
            same = [raw[c].eqNullSafe(seen[c]) for c in cols]
            cond = (raw["log_date"] == seen["log_date"]) & (raw["row_hash"] == seen["row_hash"])
            for c in same:
                cond = cond & c
            raw = raw.join(seen, cond, "left_anti")
        # The batch's new rows feed three writes; keep them instead of recomputing the
        # anti join. If an executor is lost they are recomputed from the batch's files.
        accepted = raw.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        # Rows of a logging day go together as far as they fit one file; a large day is split over tasks.
        _overwrite_partitions(accepted.hint("rebalance", "log_date"), self.path("ledger"), "batch_id", "log_date")
        text = [c for c in cols if c not in ("logged_at",) and c != SPECS[self.table].key]
        carried = [F.col(c).alias(f"raw_{c}") for c in text]
        verdicts = VERDICTS[self.table](
            accepted.select(*cols, *carried), keep=tuple(f"raw_{c}" for c in text)
        ).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        clean = verdicts.where(F.col("reject_reason").isNull()).select(*cols, "batch_id")
        _overwrite_partitions(clean, self.path("clean"), "batch_id")
        rejected = verdicts.where(F.col("reject_reason").isNotNull()).select(
            *[F.col(f"raw_{c}").alias(c) if c in text else F.col(c) for c in cols],
            "reject_reason",
            "batch_id",
        )
        _overwrite_partitions(rejected, self.path("rejected"), "batch_id")
        accepted.unpersist()
        batch_clean = _read_or_empty(self.spark, f"{self.path('clean')}/batch_id={batch_id}", self.clean_schema())
        for step in self.extra:
            step(batch_clean, batch_id)

    def source(self, landing_dir: str, file_glob: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        reader = self.spark.readStream.schema(RAW_TYPES[self.table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        return reader.parquet(landing_dir)

    def run(self, landing_dir: str, file_glob: str | None = None, files_per_batch: int = FILES_PER_BATCH,
            checkpoint: str | None = None, every: str | None = None):
        """Start the stream; resumes from the checkpoint after a stop.

        Without `every`, processes every file available now and returns when
        done (a catch-up or scheduled run). With `every` (e.g. "1 minute"),
        keeps polling the landing folder at that interval and returns the
        running StreamingQuery.
        """
        writer = (
            self.source(landing_dir, file_glob, files_per_batch)
            .writeStream.foreachBatch(self.handle_batch)
            .option("checkpointLocation", checkpoint or self.path("_checkpoint"))
        )
        if every:
            return writer.trigger(processingTime=every).start()
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query

    def clean_schema(self) -> str:
        types = {**SPECS[self.table].published_types, "passenger_count": "double"}
        return ", ".join(f"{c} {types[c]}" for c in self.columns)

    def clean_rows(self) -> DataFrame:
        """Every clean row the stream has appended so far; none before the first valid row."""
        return _read_or_empty(self.spark, self.path("clean"), self.clean_schema()).select(*self.columns)

    def rejected_rows(self) -> DataFrame:
        """Rows the cleaning rules held back, as delivered, with reject_reason and batch_id."""
        schema = RAW_TYPES[self.table] + ", reject_reason string, batch_id bigint"
        return _read_or_empty(self.spark, self.path("rejected"), schema)


# ---- hourly delay ------------------------------------------------------------

EPOCH = "1970-01-01 00:00:00"


def _micros(col: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(col))


def with_earlier_top(marks: DataFrame) -> DataFrame:
    """marks (one row per logged_at, with `top`) and `earlier`, the greatest top logged strictly before.

    The running maximum is put together from those within the minute, over
    the minutes of the day and over the days, so that no task gets more
    than one minute's marks, one day's minutes, or one row per day.
    """
    stamped = marks.withColumn("_minute", F.floor(_micros("logged_at") / 60_000_000)).withColumn(
        "_day", F.floor(F.col("_minute") / 1440))

    def before(value: str, order: str, *keys: str) -> F.Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.max(value).over(window)

    minutes = stamped.groupBy("_day", "_minute").agg(F.max("top").alias("_top"))
    days = minutes.groupBy("_day").agg(F.max("_top").alias("_top"))
    days = days.select("_day", before("_top", "_day").alias("_days"))
    minutes = minutes.select("_day", "_minute", before("_top", "_minute", "_day").alias("_minutes"))
    return (
        stamped.withColumn("_within", before("top", "logged_at", "_minute"))
        .join(minutes, ["_day", "_minute"])
        .join(days, "_day")
        .select("logged_at", "top", F.greatest("_within", "_minutes", "_days").alias("earlier"))
    )


class HourlyDelay:
    """Per-batch partial aggregates of delay per route and clock hour of scheduled_time.

    A trip is too late, and left out, when its scheduled time is more than
    30 days before the greatest scheduled time among trips logged strictly
    earlier, in this batch or one before. What a batch hands on to the next
    are its `marks`: the logging times at which the greatest scheduled time
    rose. Of those more than 30 days older than the newest, only the last is
    handed on. Trips arrive in logging order; one logged before all marks
    kept has nothing to be compared with and counts.

    The marks lie in two slots used in turn, so the state takes the room of two
    batches, and a replayed batch still finds what the one before it left.
    """

    def __init__(self, stream: IngestStream, lateness_days: int = LATENESS_DAYS):
        self.stream = stream
        self.lateness_days = lateness_days

    def path(self, name: str) -> str:
        return self.stream.path(name)

    def _handed_on(self, batch_id: int) -> DataFrame:
        """The marks that the batch before left, without those that no longer matter."""
        schema = "logged_at timestamp_ntz, top timestamp_ntz, batch_id bigint"
        marks = _read_or_empty(self.stream.spark, f"{self.path('marks')}/slot={(batch_id - 1) % 2}", schema)
        marks = marks.where(F.col("batch_id") == batch_id - 1).select("logged_at", "top")
        newest = marks.agg(F.max("logged_at")).collect()[0][0]
        if newest is None:
            return marks
        cut = F.lit(newest - timedelta(days=self.lateness_days))
        last_old = marks.where(F.col("logged_at") <= cut).agg(F.max("logged_at")).collect()[0][0]
        return marks if last_old is None else marks.where(F.col("logged_at") >= F.lit(last_old))

    def __call__(self, clean: DataFrame, batch_id: int) -> None:
        this_batch = F.lit(batch_id).cast("bigint").alias("batch_id")
        rows = clean.select("route_id", "scheduled_time", "delay_minutes", "logged_at")
        tops = rows.where("logged_at IS NOT NULL").select("logged_at", F.col("scheduled_time").alias("top"))
        marks = tops.unionByName(self._handed_on(batch_id)).groupBy("logged_at").agg(F.max("top").alias("top"))
        judged = with_earlier_top(marks)
        limit = F.col("earlier") - F.expr(f"INTERVAL {self.lateness_days} DAYS")
        kept = rows.join(judged.select("logged_at", "earlier"), "logged_at", "left").where(
            F.col("earlier").isNull() | (F.col("scheduled_time") >= limit))
        partial = kept.groupBy("route_id", hour_start("scheduled_time").alias("window_start")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("delay_minutes").cast("bigint").alias("delay_sum"),
            F.max("delay_minutes").alias("max_delay"),
        )
        _overwrite_partitions(partial.select("*", this_batch), self.path("hourly_partials"), "batch_id")
        rises = judged.where(F.col("earlier").isNull() | (F.col("top") > F.col("earlier")))
        rises = rises.select("logged_at", "top", this_batch, F.lit(batch_id % 2).alias("slot"))
        _overwrite_partitions(rises, self.path("marks"), "slot")

    def result(self) -> DataFrame:
        schema = "route_id bigint, window_start timestamp_ntz, trips bigint, delay_sum bigint, max_delay int, batch_id bigint"
        partials = _read_or_empty(self.stream.spark, self.path("hourly_partials"), schema)
        g = partials.groupBy("route_id", "window_start").agg(
            F.sum("trips").alias("trips"),
            F.sum("delay_sum").alias("_s"),
            F.max("max_delay").alias("max_delay"),
        )
        return g.select(
            "route_id", "window_start", "trips", (F.col("_s") / F.col("trips")).alias("avg_delay"), "max_delay"
        )


# ---- route-day load ------------------------------------------------------------


class RouteDayLoad:
    """Per-batch head counts per trip; the trips' routes and days are looked up when the result is read."""

    def __init__(self, stream: IngestStream):
        self.stream = stream

    def __call__(self, clean: DataFrame, batch_id: int) -> None:
        per_trip = clean.groupBy("trip_id").agg(
            F.count(F.lit(1)).alias("load_rows"), F.sum("passenger_count").alias("passengers")
        )
        partial = per_trip.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        _overwrite_partitions(partial, self.stream.path("trip_partials"), "batch_id")

    def result(self, trips: DataFrame) -> DataFrame:
        """Load rows, passengers and trips per route and service day; counts without a trip in `trips` are left out."""
        schema = "trip_id bigint, load_rows bigint, passengers double"
        partials = _read_or_empty(self.stream.spark, self.stream.path("trip_partials"), schema)
        per_trip = partials.groupBy("trip_id").agg(
            F.sum("load_rows").alias("load_rows"), F.sum("passengers").alias("passengers")
        )
        known = trips.select("trip_id", "route_id", F.col("scheduled_time").cast("date").alias("service_date"))
        return per_trip.join(known, "trip_id").groupBy("route_id", "service_date").agg(
            F.sum("load_rows").alias("load_rows"),
            F.sum("passengers").alias("passengers"),
            F.count(F.lit(1)).alias("trips"),
        )
