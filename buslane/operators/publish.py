"""Validation and publishing of the clean tables as typed tables.

A database with declared keys would reject bad rows on insert; Parquet
tables enforce nothing, so the checks run here, for all seven tables,
before anything is written:

* conform: whole-number measures become int and coordinates / money become
  decimals, rounding half away from zero; values that do not fit become null;
* a row is quarantined with the first failing reason, in this order:
  ``not_null`` (any column null), ``too_long`` (a name over its declared
  length), ``duplicate_key`` (its key occurs in more than one clean row; all
  such rows go), ``orphan`` (a route, stop or trip reference absent from
  the published parent);
* parents are decided first, so children are checked against what is
  actually published.

Only keys and references are compared between rows. What fails, usually
little, is then joined to the whole rows: it is broadcast when it fits, so
the rows of a large table stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.tables import SPECS, TABLES

REASONS = ("not_null", "too_long", "duplicate_key", "orphan")
INT_MEASURES = ("distance_km", "stop_order", "capacity", "passenger_count")


def conform(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast a clean table to its published types; values that do not fit become null. Columns `keep` stay as they are."""
    types = SPECS[table].published_types
    cols = []
    for name in SPECS[table].columns:
        t = types[name]
        c = F.col(name)
        if name in INT_MEASURES:
            # Round half away from zero first: a plain cast would truncate 12.5 to 12.
            c = F.round(c, 0).try_cast("int")
        elif t.startswith("decimal"):
            # The cast itself rounds half away from zero to the target scale.
            c = c.try_cast(t)
        else:
            c = c.try_cast(t)
        cols.append(c.alias(name))
    return df.select(*cols, *keep)


def _first_reason(checks: list[tuple[str, object]]):
    out = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def _failing_keys(typed: DataFrame, table: str, published_parents: dict[str, DataFrame], taken: DataFrame | None) -> DataFrame:
    """(column, value), each once: keys that other rows hold as well, and references without a published parent."""
    spec = SPECS[table]
    key = F.col(spec.key).alias("value")
    failing = typed.groupBy(key).count().where("count > 1").select("value")
    if taken is not None:
        failing = failing.union(taken.select(key)).distinct()
    failing = failing.select(F.lit(spec.key).alias("column"), "value")
    for fk in spec.foreign_keys:
        parents = published_parents[fk.parent].select(F.col(fk.parent_column).alias("value"))
        orphans = typed.select(F.col(fk.column).alias("value")).distinct().join(parents, "value", "left_anti")
        failing = failing.unionByName(orphans.select(F.lit(fk.column).alias("column"), "value"))
    return failing.where("value IS NOT NULL")


def flag_table(df: DataFrame, table: str, published_parents: dict[str, DataFrame], keep: tuple[str, ...] = (),
               taken: DataFrame | None = None, store: Callable[[DataFrame, str], DataFrame] = lambda rows, name: rows) -> DataFrame:
    """The conformed table with a `reason` column: null when the row may be published.

    Columns `keep` are carried along. `taken` has keys that rows elsewhere
    hold as well. `store(rows, name)` may keep the failing keys as a table; their
    size is then known before the whole rows are joined with them.
    """
    spec = SPECS[table]
    typed = conform(df, table, keep)
    failing = store(_failing_keys(typed, table, published_parents, taken), f"failing_keys_{table}")
    references = [fk.column for fk in spec.foreign_keys]
    flagged = typed
    for c in (spec.key, *references):
        flagged = flagged.join(failing.where(F.col("column") == c).select(F.col("value").alias(c), F.lit(True).alias(f"_{c}_fails")), c, "left")

    any_null = F.lit(False)
    for c in spec.columns:
        any_null = any_null | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in spec.max_lengths.items():
        too_long = too_long | (F.length(c) > n)
    orphan = F.lit(False)
    for c in references:
        orphan = orphan | F.col(f"_{c}_fails").isNotNull()
    checks = [("not_null", any_null), ("too_long", too_long), ("duplicate_key", F.col(f"_{spec.key}_fails").isNotNull()), ("orphan", orphan)]
    return flagged.select(*spec.columns, *keep, _first_reason(checks).alias("reason"))


def flag_all(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Flag all seven tables, parents before children (lazy; nothing runs yet)."""
    flagged: dict[str, DataFrame] = {}
    published: dict[str, DataFrame] = {}
    for table in TABLES:
        flagged[table] = flag_table(clean[table], table, published)
        published[table] = published_rows(flagged[table])
    return flagged


def published_rows(flagged: DataFrame) -> DataFrame:
    """Rows of a flagged table that pass every check, without the reason column."""
    return flagged.where(F.col("reason").isNull()).drop("reason")


def quarantined_rows(flagged: DataFrame, table: str) -> DataFrame:
    """Held-back rows of one table: table, reason, key and the row as JSON text."""
    spec = SPECS[table]
    return flagged.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"),
        "reason",
        F.col(spec.key).alias("key_value"),
        F.to_json(F.struct(*spec.columns)).alias("row_json"),
    )


def publish_counts(flagged: dict[str, DataFrame]) -> DataFrame:
    """One row per table: published_rows and quarantined_rows (one pass per table)."""
    parts = [
        df.agg(
            F.lit(t).alias("table_name"),
            F.count_if(F.col("reason").isNull()).alias("published_rows"),
            F.count_if(F.col("reason").isNotNull()).alias("quarantined_rows"),
        )
        for t, df in flagged.items()
    ]
    return _union(parts)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows per table and reason."""
    return quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
