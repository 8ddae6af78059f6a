"""The write jobs: clean, publish, refresh the reports, export, load, merge.

Each job writes a complete new version of its table set and commits it
at the end (buslane.sources.versioned), so it can be rerun after a stop and
readers always see the last complete version. Intermediate results are
written to the run's folder instead of being kept in executor memory, so
a lost executor costs a task retry, not the job.

Locations: every set lives under `state_root(spark, ...)`, i.e. the
cluster's shared checkpoint folder, in a sub-folder derived from the data
folder it was built from, so different data sets never mix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from buslane.operators import publish, reports
from buslane.operators.cleaning import CLEANERS
from buslane.plans.staging import staged
from buslane.session import state_root
from buslane.sources.raw import delivered_path, read_raw, read_raw_tables
from buslane.sources.versioned import PACKED, TableSet, new_run_id
from buslane.tables import SPECS, TABLES

REPORTS = (
    "delayed_routes",
    "underutilized_routes",
    "peak_hours",
    "route_profit",
    "route_performance",
    "hub_coverage",
)


# Publish order: each wave only references tables of earlier waves.
PUBLISH_WAVES = (
    ("routes", "stops"),
    ("route_stops", "buses", "trips", "fuel_expenses"),
    ("passenger_load",),
)


def _in_parallel(fn, items):
    """fn over items as concurrent Spark jobs (one driver thread each); results in item order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return list(pool.map(fn, items))


# Raise it with every change to what the clean or publish job writes, so that older versions are rebuilt.
RULES_VERSION = 3


def delivered_files(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """path, length and modificationTime of every file of the given tables; no file is opened."""
    files = spark.read.format("binaryFile").load([delivered_path(spark, data_dir, t) for t in tables])
    return files.select("path", "length", "modificationTime")


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identity of a data folder's delivered files and of the rules that clean and publish them.

    A committed clean or publish version is reused only when it matches, so a
    file added, removed or replaced under the same name leads to a
    rebuild. It covers every file's path, length and modification time;
    one row reaches the driver and no data is read.
    """
    row = delivered_files(spark, data_dir).select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(
        F.bit_xor("h"), F.count(F.lit(1))).collect()[0]
    return f"{RULES_VERSION}:{row[0]}:{row[1]}"


def _dataset_key(data_dir: str) -> str:
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def table_set(spark: SparkSession, data_dir: str, stage: str) -> TableSet:
    """The table set of one stage (clean, published, reports, ...) built from data_dir."""
    return TableSet(spark, state_root(spark, f"{stage}/{_dataset_key(data_dir)}"))


def standing_folder(spark: SparkSession, data_dir: str, table: str, name: str) -> str:
    """Folder where a stream or keyed table over one delivered table goes on from call to call.

    New files are added to what the folder holds. When a file seen earlier
    was replaced or removed, the state built from it no longer holds, and a
    new folder is begun.
    """
    seen = table_set(spark, data_dir, f"standing/{RULES_VERSION}/{name}")
    files = delivered_files(spark, data_dir, (table,))
    last = seen.manifest()
    run = new_run_id()
    folder = state_root(spark, f"{name}/{_dataset_key(data_dir)}/{run}")
    if last is not None:
        changed = spark.read.parquet(last["tables"]["files"]).join(files, files.columns, "left_anti")
        if changed.isEmpty():
            folder = last["info"]["folder"]
    seen.commit(run, {"files": seen.write(run, "files", files)}, {"folder": folder})
    return folder


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ---- clean -----------------------------------------------------------------


def run_clean(spark: SparkSession, data_dir: str) -> tuple[TableSet, str, DataFrame]:
    """Profile the seven raw tables, write the seven clean tables, commit them together.

    Each table is scanned and shuffled once: the copy removal groups on all
    columns and counts copies, and the profile (rows delivered, surplus
    copies) is read from observed metrics of that same write job instead of
    a second pass. Returns the set, the run id and a DataFrame of
    table_name, raw_rows, duplicate_rows, clean_rows.
    """
    ts = table_set(spark, data_dir, "clean")
    run = new_run_id()
    fingerprint = input_fingerprint(spark, data_dir)
    raw = read_raw_tables(spark, data_dir)

    def clean_one(t: str) -> tuple:
        cols = raw[t].columns
        # One shuffle per table: group on every column (nulls equal), keeping how many
        # copies each distinct row had; the cleaner then skips its own copy removal.
        nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in cols])
        distinct = raw[t].groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        seen = Observation(f"profile_{t}_{run}")
        observed = distinct.observe(
            seen,
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("raw_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(F.col("_copies") * nulls), F.lit(0)).alias("null_cells"),
        )
        path = ts.write(run, t, CLEANERS[t](observed.select(*cols), deduplicated=True))
        m = seen.get
        rows = int(m["raw_rows"])
        return t, path, rows, len(cols), int(m["null_cells"]), rows - int(m["distinct_rows"])

    # The seven tables are independent: their jobs run side by side.
    done = _in_parallel(clean_one, TABLES)
    paths = {d[0]: d[1] for d in done}
    profile = [(t, rows, ncols, null_cells, dups) for t, _, rows, ncols, null_cells, dups in done]
    profile_df = spark.createDataFrame(
        profile,
        "table_name string, row_count bigint, column_count int, null_cells bigint, duplicate_rows bigint",
    )
    profile_path = ts.write(run, "_profile", profile_df)
    ts.commit(run, {**paths, "_profile": profile_path}, {"fingerprint": fingerprint})
    written = _union(
        [
            spark.read.parquet(paths[t]).agg(
                F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("clean_rows")
            )
            for t in TABLES
        ]
    )
    stats = spark.read.parquet(profile_path).join(written, "table_name").select(
        "table_name",
        F.col("row_count").alias("raw_rows"),
        "duplicate_rows",
        "clean_rows",
    )
    return ts, run, stats


# ---- publish ---------------------------------------------------------------


def published_schema(table: str) -> str:
    types = SPECS[table].published_types
    return ", ".join(f"{c} {types[c]}" for c in SPECS[table].columns)


def read_published(ts: TableSet, table: str, manifest: dict | None = None) -> DataFrame:
    """One published table of the current (or given) publish version."""
    m = manifest or ts.manifest()
    if m is None:
        raise LookupError(f"nothing published under {ts.root}")
    return ts.spark.read.schema(published_schema(table)).parquet(m["tables"][table])


def read_quarantine(ts: TableSet, manifest: dict | None = None) -> DataFrame:
    m = manifest or ts.manifest()
    return ts.spark.read.schema(
        "table_name string, reason string, key_value bigint, row_json string"
    ).parquet(m["tables"]["quarantine"])


def run_publish(spark: SparkSession, data_dir: str, clean: dict[str, DataFrame]) -> tuple[TableSet, str, dict]:
    """Validate all seven clean tables, then publish them and the quarantine as one version.

    Parents are validated first. Each table is written once, with the rows
    to publish in a folder of their own and the others beside it by reason,
    and children are checked against the parent rows read back from there.
    Only when all seven are validated and the quarantine is written does
    the manifest commit the version; it names the folders of published rows.
    """
    ts = table_set(spark, data_dir, "published")
    run = new_run_id()
    fingerprint = input_fingerprint(spark, data_dir)
    paths: dict[str, str] = {}
    published: dict[str, DataFrame] = {}

    def validate(t: str) -> str:
        parents = {fk.parent: published[fk.parent] for fk in SPECS[t].foreign_keys}
        flagged = publish.flag_table(clean[t], t, parents, store=staged)
        state = F.coalesce("reason", F.lit("published")).alias("state")
        flagged.select(*SPECS[t].columns, state).write.mode("errorifexists").options(**PACKED).partitionBy("state").parquet(
            ts.table_path(run, t))
        path = f"{ts.table_path(run, t)}/state=published"
        # Without a row to publish the folder is missing: it then gets an empty table.
        spark.createDataFrame([], published_schema(t)).write.mode("ignore").parquet(path)
        return path

    # Tables whose parents are validated run side by side, parents first.
    for wave in PUBLISH_WAVES:
        for t, path in zip(wave, _in_parallel(validate, wave)):
            paths[t] = path
            published[t] = spark.read.schema(published_schema(t)).parquet(path)
    held = []
    for t in TABLES:
        rows = spark.read.schema(f"{published_schema(t)}, state string").parquet(ts.table_path(run, t))
        rows = rows.where(F.col("state") != "published").withColumnRenamed("state", "reason")
        held.append(publish.quarantined_rows(rows, t))
    paths["quarantine"] = ts.write(run, "quarantine", _union(held))
    info = {"fingerprint": fingerprint}
    ts.commit(run, paths, info)
    return ts, run, {"run_id": run, "tables": paths, "info": info}


def publish_counts(ts: TableSet, manifest: dict) -> DataFrame:
    """table_name, published_rows, quarantined_rows of one publish version."""
    published = _union([
        read_published(ts, t, manifest).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("published_rows"))
        for t in TABLES
    ])
    held = read_quarantine(ts, manifest).groupBy("table_name").agg(F.count(F.lit(1)).alias("_held"))
    return published.join(held, "table_name", "left").select(
        "table_name", "published_rows", F.coalesce("_held", F.lit(0)).cast("bigint").alias("quarantined_rows"))


# ---- current versions -------------------------------------------------------


def published_snapshot(spark: SparkSession, data_dir: str, refresh: bool = False):
    """(set, manifest) of the data folder's published tables.

    The newest committed version if it was built from the files as they are
    now by the same rules, else a fresh clean and publish run;
    refresh=True always rebuilds.
    """
    ts = table_set(spark, data_dir, "published")
    found = None if refresh else _committed(ts, spark, data_dir)
    if found is None:
        if refresh:
            run_clean(spark, data_dir)
        _, _, found = run_publish(spark, data_dir, clean_from_snapshot(spark, data_dir))
    return ts, found


def _committed(ts: TableSet, spark: SparkSession, data_dir: str) -> dict | None:
    """The set's newest committed version if it was built from these inputs by these rules."""
    m = ts.manifest()
    if m is not None and m.get("info", {}).get("fingerprint") == input_fingerprint(spark, data_dir):
        return m
    return None


def clean_from_snapshot(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The data folder's clean tables as the clean job wrote them, made first when they are not current."""
    ts = table_set(spark, data_dir, "clean")
    m = _committed(ts, spark, data_dir)
    if m is None:
        run_clean(spark, data_dir)
        m = ts.manifest()
    return {t: spark.read.parquet(m["tables"][t]) for t in TABLES}


def write_clean_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Clean one delivered table, commit it as the current clean version of that table, and read it back."""
    ts = table_set(spark, data_dir, f"clean_{table}")
    run = new_run_id()
    path = ts.write(run, table, CLEANERS[table](read_raw(spark, data_dir, table)))
    ts.commit(run, {table: path})
    return spark.read.parquet(path)


def published_from_snapshot(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    ts, manifest = published_snapshot(spark, data_dir)
    return {t: read_published(ts, t, manifest) for t in TABLES}


# ---- reports ---------------------------------------------------------------


def build_reports(p: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six operations reports over a dict of published tables."""
    return {
        "delayed_routes": reports.delayed_routes(p["trips"], p["routes"]),
        "underutilized_routes": reports.underutilized_routes(
            p["passenger_load"], p["trips"], p["routes"], p["buses"]
        ),
        "peak_hours": reports.peak_hours(p["trips"], p["passenger_load"]),
        "route_profit": reports.route_profit(p["fuel_expenses"], p["routes"], p["trips"], p["passenger_load"]),
        "route_performance": reports.route_performance(p["trips"], p["routes"], p["passenger_load"]),
        "hub_coverage": reports.hub_coverage(p["routes"]),
    }


def run_reports(spark: SparkSession, data_dir: str, published: dict[str, DataFrame]) -> DataFrame:
    """Write the six reports as one new version of the report set; report_name, row_count."""
    ts = table_set(spark, data_dir, "reports")
    run = new_run_id()
    paths = {name: ts.write(run, name, df) for name, df in build_reports(published).items()}
    ts.commit(run, paths)
    return _union(
        [
            spark.read.parquet(paths[name]).agg(
                F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count")
            )
            for name in REPORTS
        ]
    )


# ---- CSV export and typed load ---------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def csv_ready(df: DataFrame) -> DataFrame:
    """Times as text: yyyy-MM-dd HH:mm:ss, with the fraction of a second only when there is one.

    Report times are whole seconds; arrival stamps (logged_at) carry
    microseconds, which a fixed seconds-only layout would drop, so the
    exact text form is written and read back losslessly.
    """
    return df.select(
        *[
            F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() == "timestamp_ntz" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def run_csv_export(spark: SparkSession, data_dir: str, published: dict[str, DataFrame]) -> tuple[TableSet, dict]:
    """Write each published table as a CSV folder with a header; commit the export as a set."""
    ts = table_set(spark, data_dir, "csv_export")
    run = new_run_id()
    paths = {t: ts.write(run, t, csv_ready(published[t]), fmt="csv", **CSV_OPTIONS) for t in TABLES}
    ts.commit(run, paths)
    return ts, paths


def read_csv_typed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A CSV folder read by column position into the table's typed schema.

    The first line of every file is skipped; any line with too few or too
    many fields, or a field that does not convert, fails the read.
    """
    return (
        spark.read.schema(published_schema(table))
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "true")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )


def run_csv_typed_load(spark: SparkSession, data_dir: str, csv_paths: dict[str, str]) -> DataFrame:
    """Load CSV folders into typed tables; a malformed table fails before anything is written."""
    ts = table_set(spark, data_dir, "typed_load")
    run = new_run_id()
    paths = {t: ts.write(run, t, read_csv_typed(spark, csv_paths[t], t)) for t in TABLES}
    ts.commit(run, paths)
    return _union(
        [
            spark.read.parquet(paths[t]).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("loaded_rows"))
            for t in TABLES
        ]
    )


# ---- keyed merge -----------------------------------------------------------

# Keys that lie together in one folder of a keyed table, as a power of two.
KEY_RANGE_BITS = 20


def _range_of(folder: str) -> str:
    return folder.rpartition("=")[2]


def read_keyed(ts: TableSet, table: str, schema, ranges: set[str] | None = None) -> DataFrame:
    """A keyed table's rows, or those of some of its key ranges; none before the first merge."""
    current = ts.manifest()
    folders = current["tables"].get(table, []) if current else []
    wanted = [folder for folder in folders if ranges is None or _range_of(folder) in ranges]
    return ts.spark.read.schema(schema).parquet(*wanted) if wanted else ts.spark.createDataFrame([], schema)


def merge_latest(ts: TableSet, table: str, batch: DataFrame, winner: Callable[[DataFrame], DataFrame],
                 range_bits: int = KEY_RANGE_BITS, beside: dict[str, str] | None = None) -> DataFrame:
    """Merge a batch into a keyed table: per key (the first column), the winning row stays. Returns the merged table.

    The table is kept in folders by key range. Only ranges that the batch
    has keys of are read and written anew; the manifest then names the new
    folders beside the old ones. A merge that stops part way leaves the table as
    it was and can be rerun. The winner is an aggregate (max over an ordering
    struct), so merging is idempotent and independent of batch order, and a
    key with many reports is combined before the shuffle. `beside` names
    further tables to commit together with the merge.
    """
    key_range = F.coalesce(F.shiftright(F.col(batch.columns[0]), range_bits), F.lit(0)).alias("key_range")
    touched = {str(r[0]) for r in batch.select(key_range).distinct().collect()}
    rows = read_keyed(ts, table, batch.schema, touched).unionByName(batch)
    run = new_run_id()
    path = ts.table_path(run, table)
    # Each range goes to as many tasks as its size asks for.
    winner(rows).select(*batch.columns, key_range).hint("rebalance", "key_range").write.mode("errorifexists").partitionBy(
        "key_range").parquet(path)
    tables = (ts.manifest() or {"tables": {}})["tables"]
    folders = [f for f in tables.get(table, []) if _range_of(f) not in touched] + [f"{path}/key_range={r}" for r in sorted(touched)]
    ts.commit(run, {**tables, table: folders, **(beside or {})})
    return read_keyed(ts, table, batch.schema)


def merge_delivered(spark: SparkSession, data_dir: str, table: str, winner: Callable[[DataFrame], DataFrame],
                    range_bits: int = KEY_RANGE_BITS) -> DataFrame:
    """A keyed table kept from a delivered table's clean rows: only files not merged yet are read.

    When a merged file was replaced or removed, its rows can't be told from the
    table's others, and a new table is begun.
    """
    files = delivered_files(spark, data_dir, (table,))
    begun = table_set(spark, data_dir, f"keyed/{RULES_VERSION}/{table}")
    last = begun.manifest()
    ts = TableSet(spark, last["info"]["root"]) if last else None
    merged = spark.read.parquet(ts.current()["files"]) if ts and ts.manifest() else None
    if merged is None or not merged.join(files, files.columns, "left_anti").isEmpty():
        run = new_run_id()
        ts, merged = TableSet(spark, f"{begun.root}/from-{run}"), files.limit(0)
        begun.commit(run, {}, {"root": ts.root})
    new = [r["path"] for r in files.join(merged, files.columns, "left_anti").select("path").collect()]
    if new:
        listed = ts.write(new_run_id(), "files", files)
        return merge_latest(ts, table, CLEANERS[table](read_raw(spark, data_dir, table, new)), winner, range_bits, {"files": listed})
    return read_keyed(ts, table, CLEANERS[table](read_raw(spark, data_dir, table)).schema)


# ---- appended deliveries ----------------------------------------------------


def read_appended(ts: TableSet, table: str) -> DataFrame:
    """All rows appended to a typed table so far; none before the first delivery."""
    current = ts.manifest()
    folders = current["tables"].get(table, []) if current else []
    if not folders:
        return ts.spark.createDataFrame([], published_schema(table))
    return ts.spark.read.schema(published_schema(table)).parquet(*folders)


def append_rows(ts: TableSet, table: str, delivery: DataFrame) -> None:
    """Append a delivery to a typed table, whole or not at all.

    Columns are matched by name; those the table lacks are ignored. A missing
    column, a missing value, or a key that the table has already or
    the delivery has twice raises ValueError and leaves the table as it was.
    Only the new rows are written, into a folder of their own, which becomes
    part of the table once they are checked. One load per set at a time.
    """
    spec = SPECS[table]
    missing = [c for c in spec.columns if c not in delivery.columns]
    if missing:
        raise ValueError(f"{table}: the delivery lacks {', '.join(missing)}")
    run = new_run_id()
    typed = delivery.select(*[F.col(c).cast(spec.published_types[c]).alias(c) for c in spec.columns])
    path = ts.write(run, table, typed)
    rows = ts.spark.read.schema(published_schema(table)).parquet(path)
    if not rows.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.columns])).isEmpty():
        raise ValueError(f"{table}: the delivery has missing values")
    # Old and new keys are brought together once, for both checks.
    keys = rows.select(spec.key, F.lit(1).alias("new")).union(read_appended(ts, table).select(spec.key, F.lit(0)))
    found = keys.groupBy(spec.key).agg(F.sum("new").alias("new"), F.count(F.lit(1)).alias("n")).agg(
        F.max("new").alias("most"), F.bool_or((F.col("new") > 0) & (F.col("n") > F.col("new"))).alias("taken")).collect()[0]
    if (found["most"] or 0) > 1:
        raise ValueError(f"{table}: the delivery repeats values of {spec.key}")
    if found["taken"]:
        raise ValueError(f"{table}: the table already has some of the delivered values of {spec.key}")
    tables = (ts.manifest() or {"tables": {}})["tables"]
    ts.commit(run, {**tables, table: [*tables.get(table, []), path]})


def append_deliveries(ts: TableSet, deliveries: dict[str, DataFrame]) -> DataFrame:
    """Append one delivery per table; table_name, rows_before, appended_rows, rows_after."""
    counts = []
    for table, delivery in deliveries.items():
        before = read_appended(ts, table).count()
        append_rows(ts, table, delivery)
        after = read_appended(ts, table).count()
        counts.append((table, before, after - before, after))
    return ts.spark.createDataFrame(counts, "table_name string, rows_before bigint, appended_rows bigint, rows_after bigint")
