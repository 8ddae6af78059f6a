"""Data-quality reports: profiles, missing values, duplicates, keys and constraints.

Every report is one aggregate pass per table, unioned into a small result;
none collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslane.tables import FOREIGN_KEYS, SPECS, TABLES

INT_RANGE = (-(2**31), 2**31 - 1)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _null_count_expr(columns) -> F.Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in columns])


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """One row: rows, columns, null cells and surplus duplicate rows (null equals null).

    Duplicates are counted by grouping on every column, which treats nulls
    as equal and is combined map-side, so copies are collapsed before the
    shuffle; three copies of a row count as two duplicates.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n"), F.first(_null_count_expr(cols)).alias("_nulls")
    )
    return distinct.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("bigint").alias("null_cells"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )


def profile_tables(raw: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count, column_count, null_cells, duplicate_rows for each raw table."""
    return _union([table_profile(raw[t], t) for t in TABLES if t in raw])


def null_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, null_count for every column of every table, zeros included."""
    parts = []
    for t in TABLES:
        if t not in raw:
            continue
        df = raw[t]
        wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        long = wide.unpivot([], df.columns, "column_name", "null_count")
        parts.append(long.select(F.lit(t).alias("table_name"), "column_name", "null_count"))
    return _union(parts)


def pk_violations(clean: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value, copies: key values found in two or more rows of a table."""
    parts = []
    for t in TABLES:
        key = SPECS[t].key
        counts = clean[t].groupBy(F.col(key).alias("key_value")).agg(
            F.count(F.lit(1)).alias("copies")
        )
        parts.append(
            counts.where(F.col("copies") > 1).select(F.lit(t).alias("table_name"), "key_value", "copies")
        )
    return _union(parts)


def fk_violations(clean: dict[str, DataFrame]) -> DataFrame:
    """child_table, child_column, parent_table, orphan_rows for each of the seven references.

    A null reference is not an orphan. The parent key set is de-duplicated
    before the anti join, so the join never multiplies rows.
    """
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        parent_keys = clean[parent].select(F.col(SPECS[parent].key).alias(column)).distinct()
        orphans = clean[child].select(column).where(F.col(column).isNotNull()).join(
            parent_keys, column, "left_anti"
        )
        parts.append(
            orphans.agg(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                F.count(F.lit(1)).alias("orphan_rows"),
            )
        )
    return _union(parts)


def _fits_int(c: F.Column) -> F.Column:
    r = F.round(c, 0)
    return r.between(*INT_RANGE)


def column_violations(clean: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, rule, row_count for values breaking the typed schema.

    Rules: not_null, too_long (names over 100 characters, bus_type over 50),
    out_of_range (whole-number measures outside 32-bit int after rounding
    half away from zero; coordinates not fitting decimal(9,6); costs not
    fitting decimal(10,2)). Only counts above zero are reported.
    """
    parts = []
    for t in TABLES:
        spec = SPECS[t]
        df = clean[t]
        checks = []
        for c in spec.columns:
            checks.append((c, "not_null", F.col(c).isNull()))
        for c, n in spec.max_lengths.items():
            checks.append((c, "too_long", F.length(c) > n))
        for c in spec.columns:
            typ = spec.published_types[c]
            if c in ("distance_km", "stop_order", "capacity", "passenger_count"):
                checks.append((c, "out_of_range", ~_fits_int(F.col(c))))
            elif typ.startswith("decimal"):
                checks.append(
                    (c, "out_of_range", F.col(c).isNotNull() & F.col(c).try_cast(typ).isNull())
                )
        names = [f"{c}|{rule}" for c, rule, _ in checks]
        wide = df.agg(
            *[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, (_, _, p) in zip(names, checks)]
        )
        long = wide.unpivot([], names, "_check", "row_count")
        parts.append(
            long.where(F.col("row_count") > 0).select(
                F.lit(t).alias("table_name"),
                F.split("_check", r"\|").getItem(0).alias("column_name"),
                F.split("_check", r"\|").getItem(1).alias("rule"),
                "row_count",
            )
        )
    return _union(parts)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count per table plus a 'total' row; empty tables give 0."""
    counts = _union(
        [tables[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in TABLES]
    )
    rolled = counts.rollup("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count"))
    return rolled.select(F.coalesce("table_name", F.lit("total")).alias("table_name"), "row_count")
