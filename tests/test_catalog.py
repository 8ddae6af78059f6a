"""Published tables and reports queried by name with Spark SQL."""

from __future__ import annotations

from buslane.operators import reports
from buslane.plans import jobs, queries
from buslane.sources import catalog


def test_sql_over_registered_tables(spark, sf0001):
    names = {r["tableName"] for r in catalog.register_published(spark, sf0001).collect()}
    assert {"routes", "trips", "passenger_load", "quarantine"} <= names
    by_sql = spark.sql(
        "SELECT r.route_name, count(*) AS n FROM bus_published.trips t "
        "JOIN bus_published.routes r ON t.route_id = r.route_id GROUP BY r.route_name"
    )
    direct = reports.delayed_routes(*[queries.published_tables(spark, sf0001)[t] for t in ("trips", "routes")], k=10_000)
    assert {(r[0], r[1]) for r in by_sql.collect()} == {(r[0], r[3]) for r in direct.collect()}
    queries.report_refresh(spark, sf0001).collect()
    listed = {r["tableName"] for r in catalog.register_reports(spark, sf0001).collect()}
    assert listed == set(jobs.REPORTS)
    assert spark.sql("SELECT count(*) FROM bus_reports.delayed_routes").collect()[0][0] <= 10


def test_database_lists_its_tables_with_columns_and_counts(spark, sf0001):
    got = {r["table_name"]: (r["columns"], r["row_count"]) for r in catalog.analytics_database(spark, sf0001).collect()}
    published = queries.published_tables(spark, sf0001)
    assert got == {t: (df.columns, df.count()) for t, df in published.items()}


def test_database_replaces_what_has_its_names_and_nothing_else(spark, sf0001):
    # Made-up earlier contents: a table, a view, and two names that are not among the seven.
    spark.sql("CREATE DATABASE IF NOT EXISTS bus_mixed")
    spark.range(3).write.mode("overwrite").saveAsTable("bus_mixed.trips")
    spark.range(4).write.mode("overwrite").saveAsTable("bus_mixed.quarantine")
    spark.sql("CREATE OR REPLACE VIEW bus_mixed.routes AS SELECT 1 AS x")
    spark.sql("CREATE OR REPLACE VIEW bus_mixed.notes AS SELECT 2 AS x")
    expected = {r["table_name"]: r["row_count"] for r in catalog.analytics_database(spark, sf0001, "bus_mixed").collect()}
    assert expected == {t: df.count() for t, df in queries.published_tables(spark, sf0001).items()}
    assert spark.table("bus_mixed.trips").dtypes == queries.published_tables(spark, sf0001)["trips"].dtypes
    assert spark.table("bus_mixed.quarantine").count() == 4 and spark.table("bus_mixed.notes").count() == 1
    before = sorted(map(tuple, spark.sql("SHOW TABLES IN bus_mixed").collect()))
    assert sum(name.startswith("trips_before_") for _, name, _ in before) == 1
    again = {r["table_name"]: r["row_count"] for r in catalog.analytics_database(spark, sf0001, "bus_mixed").collect()}
    assert again == expected and sorted(map(tuple, spark.sql("SHOW TABLES IN bus_mixed").collect())) == before
