"""Reading the tables as the depots deliver them."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from buslane.functions.text import null_tokens
from buslane.sources.versioned import path_exists
from buslane.tables import SPECS, TABLES, table_path


def with_null_tokens(df: DataFrame) -> DataFrame:
    """Read every text field that is a missing-value token (NA, n/a, empty, ...) as null."""
    return df.select(
        *[
            null_tokens(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def delivered_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where a delivered table lies: <table>.csv if the data folder has it, else <table>.parquet."""
    csv = table_path(data_dir, table, "csv")
    return csv if path_exists(spark, csv) else table_path(data_dir, table)


def read_raw(spark: SparkSession, data_dir: str, table: str, files: list[str] | None = None) -> DataFrame:
    """One delivered table or some of its files, columns in catalogue order, missing-value tokens as null."""
    path = delivered_path(spark, data_dir, table)
    if path.endswith(".csv"):
        return read_delivered_csv(spark, files or path, table)
    df = spark.read.parquet(*(files or [path]))
    return with_null_tokens(df.select(*SPECS[table].columns))


# Headers read at the same time.
HEADER_THREADS = 16


def _by_header(spark: SparkSession, path: str | list[str], reader) -> list[DataFrame]:
    """The files under path, those with the same columns in the same order read together."""
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect()]
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        # Only the first line is read here.
        headers = pool.map(lambda file: tuple(reader().csv(file).columns), files)
        groups = defaultdict(list)
        for file, header in zip(files, headers):
            groups[header].append(file)
    return [reader().csv(same) for _, same in sorted(groups.items())] or [reader().csv(path)]


def read_delivered_csv(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """A table delivered as CSV with a header: columns picked by name, all read as text.

    Each file may have its columns in an order of its own, and further ones, which are
    ignored. Ids are cast to bigint (null when not a whole number) and `logged_at`
    to timestamp_ntz, as in the Parquet deliveries; checked numbers and
    times stay text for the cleaning jobs. Quoted fields may hold commas,
    doubled quotes and line breaks; a line with more fields than its
    header fails the read instead of being cut silently.
    A file is read by one task, so large tables should come as several files.
    """
    def reader():
        return (
            spark.read.option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .option("inferSchema", "false")
            .option("enforceSchema", "false")
        )

    df = reduce(DataFrame.unionByName, [part.select(*SPECS[table].columns) for part in _by_header(spark, path, reader)])
    spec = SPECS[table]
    text = with_null_tokens(df)
    cols = []
    for c in spec.columns:
        if c == "logged_at":
            cols.append(F.col(c).try_cast("timestamp_ntz").alias(c))
        elif spec.published_types[c] == "bigint":
            # Spreadsheets write whole ids as 12.0.
            number = F.col(c).try_cast("decimal(38,6)")
            cols.append(F.when(number == F.floor(number), number.try_cast("bigint")).alias(c))
        else:
            cols.append(F.col(c))
    return text.select(*cols)


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All seven delivered tables, lazily."""
    return {t: read_raw(spark, data_dir, t) for t in TABLES}
