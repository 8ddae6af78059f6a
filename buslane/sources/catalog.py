"""Names in the session catalog for the published tables and reports.

The jobs keep their output as versioned folders. analytics_database() gives the
seven published tables as tables of a database; register_published() and
register_reports() give views, also over the quarantine and the reports, so
analysts can write `SELECT ... FROM bus_published.trips` or `SHOW TABLES IN
bus_reports` with Spark SQL. Calling them again after a new publish moves the names to the
new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslane.plans import jobs
from buslane.tables import SPECS, TABLES


def _quote(path: str) -> str:
    return path.replace("`", "``")


def register_published(spark: SparkSession, data_dir: str, database: str = "bus_published") -> DataFrame:
    """Views over the data folder's current published tables and quarantine; lists them."""
    ts, manifest = jobs.published_snapshot(spark, data_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for t in TABLES:
        cols = ", ".join(SPECS[t].columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{t} AS SELECT {cols} "
            f"FROM parquet.`{_quote(manifest['tables'][t])}`"
        )
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.quarantine AS "
        f"SELECT * FROM parquet.`{_quote(manifest['tables']['quarantine'])}`"
    )
    return spark.sql(f"SHOW TABLES IN {database}")


def refresh_database(spark: SparkSession, tables: dict[str, str], schemas: dict[str, str], database: str) -> None:
    """Make `database` hold each of `tables` (name: Parquet folder), in place of what had that name.

    The tables lie where they were written, so nothing is copied, and a table
    that is there already is left alone. Names are all that is dropped: a
    table that keeps its own data in the warehouse is renamed, never deleted.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, folder in tables.items():
        at = f"{database}.{name}"
        if spark.catalog.tableExists(at):
            kind = spark.catalog.getTable(at).tableType
            if kind == "EXTERNAL":
                about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {at}").collect()}
                if about.get("Location", "").removeprefix("file:") == folder.removeprefix("file:"):
                    continue
            if kind == "MANAGED":
                spark.sql(f"ALTER TABLE {at} RENAME TO {database}.{name}_before_{uuid.uuid4().hex[:8]}")
            else:
                spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {at}")
        location = folder.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {at} ({schemas[name]}) USING parquet LOCATION '{location}'")


def analytics_database(spark: SparkSession, data_dir: str, database: str = "bus_analytics") -> DataFrame:
    """Bring the database's seven tables up to date; table_name, columns and row_count as SQL answers them."""
    _, manifest = jobs.published_snapshot(spark, data_dir)
    refresh_database(spark, {t: manifest["tables"][t] for t in TABLES}, {t: jobs.published_schema(t) for t in TABLES}, database)
    listed = spark.sql(f"SHOW TABLES IN {database}").where(F.col("tableName").isin(*TABLES))
    counts = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, array({', '.join(repr(c) for c in spark.table(f'{database}.{t}').columns)}) AS columns, "
        f"count(*) AS row_count FROM {database}.{t}"
        for t in TABLES
    )
    return spark.sql(counts).join(listed.select(F.col("tableName").alias("table_name")), "table_name", "left_semi")


def register_reports(spark: SparkSession, data_dir: str, database: str = "bus_reports") -> DataFrame:
    """Views over the data folder's current report tables; lists them."""
    tables = jobs.table_set(spark, data_dir, "reports").current()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, path in tables.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{_quote(path)}`")
    return spark.sql(f"SHOW TABLES IN {database}")
