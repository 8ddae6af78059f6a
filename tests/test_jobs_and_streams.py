"""Write jobs and streams: restarts, replays, merge laws and malformed input."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from buslane.operators import cleaning, operations
from buslane.plans import jobs, queries
from buslane.sources.raw import read_raw, with_null_tokens
from buslane.sources.versioned import TableSet
from buslane.streaming.ingest import HourlyDelay, IngestStream
from buslane.tables import TABLES


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """Raw trips split into three arrival files by logged_at, with copies across files."""
    folder = _scratch()
    raw = spark.read.parquet(f"{sf0001}/trips.parquet")
    ordered = raw.withColumn("_r", F.percent_rank().over(Window.orderBy("logged_at", "trip_id")))
    parts = [
        ordered.where(F.col("_r") < 0.33),
        ordered.where((F.col("_r") >= 0.33) & (F.col("_r") < 0.66)),
        ordered.where(F.col("_r") >= 0.66),
    ]
    # Exact copies of a few rows of the first file arrive again with the second file.
    copies = parts[0].orderBy("trip_id").limit(5)
    parts[1] = parts[1].unionByName(copies)
    for i, p in enumerate(parts):
        p.drop("_r").coalesce(1).write.parquet(f"{folder}/all/part{i}")
    return folder, raw


def _stage_files(folder, upto):
    """Place the first `upto` arrival files in the landing folder, in arrival order.

    The file source takes new files oldest first, so each file gets its own
    modification time.
    """
    for i in range(upto):
        target = f"{folder}/landing/arrival{i}.parquet"
        if os.path.exists(target):
            continue
        (src,) = glob.glob(f"{folder}/all/part{i}/part-*.parquet")
        shutil.copy(src, target)
        os.utime(target, (1_800_000_000 + 60 * i, 1_800_000_000 + 60 * i))


def test_stream_restart_neither_loses_nor_repeats(spark, landing):
    folder, raw = landing
    root = _scratch()
    stream = IngestStream(spark, "trips", root)
    hourly = HourlyDelay(stream)
    stream.extra.append(hourly)
    os.makedirs(f"{folder}/landing")
    _stage_files(folder, 1)
    stream.run(f"{folder}/landing", file_glob="*.parquet", files_per_batch=1)
    first = stream.clean_rows().count()
    _stage_files(folder, 3)
    stream.run(f"{folder}/landing", file_glob="*.parquet", files_per_batch=1)
    expected = cleaning.clean_trips(with_null_tokens(raw))
    assert first > 0
    assert _rows(stream.clean_rows()) == _rows(expected)
    # Replaying a batch (as after a stop before its commit) rewrites the same rows.
    batch0 = spark.read.parquet(f"{folder}/all/part0")
    stream.handle_batch(batch0, 0)
    assert _rows(stream.clean_rows()) == _rows(expected)
    total = hourly.result().agg(F.sum("trips")).collect()[0][0]
    assert total == expected.count()


def test_merge_is_order_and_split_independent_and_idempotent(spark, sf0001):
    clean = cleaning.clean_trips(read_raw(spark, sf0001, "trips"))
    a, b, c = clean.randomSplit([0.3, 0.3, 0.4], seed=3)
    first, second = TableSet(spark, _scratch()), TableSet(spark, _scratch())
    for batch in (a, b, c):
        jobs.merge_latest(first, "trips", batch, operations.trip_upsert_winner)
    for batch in (c, a, b, a):
        jobs.merge_latest(second, "trips", batch, operations.trip_upsert_winner)
    got1, got2 = _rows(first.read("trips")), _rows(second.read("trips"))
    assert got1 == got2
    assert got1 == _rows(operations.trip_upsert_winner(clean).select(*clean.columns))
    assert sum(got1.values()) == clean.select("trip_id").distinct().count()


def test_stopped_merge_leaves_the_table_and_can_be_rerun(spark):
    # Made-up reports: trip 1 is reported again, trip 2 is new.
    schema = "load_id bigint, trip_id bigint, stop_id bigint, passenger_count double, logged_at timestamp_ntz"
    ts = TableSet(spark, _scratch())
    old = [(1, 1, 1, 5.0, datetime(2026, 1, 1))]
    new = [(1, 1, 1, 7.0, datetime(2026, 1, 2)), (2, 1, 1, 3.0, datetime(2026, 1, 2))]
    jobs.merge_latest(ts, "loads", spark.createDataFrame(old, schema), operations.load_upsert_winner)
    batch = spark.createDataFrame(new, schema)
    failing = batch.withColumn("stop_id", F.when(F.col("load_id") == 2, F.raise_error(F.lit("stopped")).cast("bigint")).otherwise(1))
    with pytest.raises(Exception, match="stopped"):
        jobs.merge_latest(ts, "loads", failing, operations.load_upsert_winner)
    assert [tuple(r) for r in ts.read("loads").collect()] == old
    jobs.merge_latest(ts, "loads", batch, operations.load_upsert_winner)
    assert sorted(tuple(r) for r in ts.read("loads").collect()) == new


def test_published_folders_hold_only_published_rows(spark, sf0001):
    ts, manifest = jobs.published_snapshot(spark, sf0001)
    counts = {r[0]: r[1] for r in jobs.publish_counts(ts, manifest).collect()}
    for t in TABLES:
        df = ts.read(t)
        assert df.columns == list(jobs.SPECS[t].columns)
        assert df.count() == counts[t]


def test_publishing_tables_without_a_valid_row(spark, sf0001):
    clean = {t: df.limit(0) for t, df in jobs.clean_from_snapshot(spark, sf0001).items()}
    # A made-up route without a name: nothing of the table can be published.
    clean["routes"] = spark.createDataFrame([(1, None, "A", "B", 3.0)], clean["routes"].schema)
    folder = _scratch()
    for t in TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    ts, _, manifest = jobs.run_publish(spark, folder, clean)
    counts = {r[0]: tuple(r)[1:] for r in jobs.publish_counts(ts, manifest).collect()}
    assert counts == {t: (0, 1 if t == "routes" else 0) for t in TABLES}
    assert jobs.read_quarantine(ts).select("reason").collect()[0][0] == "not_null"
    assert ts.read("routes").count() == 0


def _trip(trip_id, scheduled, logged):
    return (trip_id, 1, scheduled, scheduled, 0, logged)


def test_lateness_is_the_same_however_trips_are_batched(spark):
    day = lambda n, **t: datetime(2026, 1, 1) + timedelta(days=n, **t)
    # Made-up trips. Trips 2 and 3 are logged at the same moment: neither makes the other late.
    trips = [
        _trip(1, day(0), day(1)),
        _trip(2, day(60), day(2)),
        _trip(3, day(1), day(2)),
        _trip(4, day(2), day(2, microseconds=1)),  # 58 days behind trip 2: late
        _trip(5, day(30), day(3)),                 # exactly 30 days behind: counts
        _trip(6, day(29, hours=23), day(90)),      # late, long after the last rise
    ]
    schema = "trip_id bigint, route_id bigint, scheduled_time timestamp_ntz, actual_time timestamp_ntz, delay_minutes int, logged_at timestamp_ntz"
    want = {day(0), day(60), day(1), day(30)}
    for cuts in ([6], [2, 6], [3, 4, 5, 6], [1, 2, 3, 4, 5, 6]):
        hourly = HourlyDelay(IngestStream(spark, "trips", _scratch()))
        start = 0
        for i, end in enumerate(cuts):
            batch = spark.createDataFrame(trips[start:end], schema)
            hourly(batch, i)
            hourly(batch, i)  # replayed, as after a stop
            start = end
        assert {r["window_start"] for r in hourly.result().collect()} == want, cuts


def test_registered_stream_and_merge_go_on_with_new_files(spark, sf0001):
    folder = _scratch()
    for t in TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    raw = spark.read.parquet(f"{sf0001}/trips.parquet")
    early, late = raw.where("trip_id % 2 = 0"), raw.where("trip_id % 2 = 1 OR trip_id IS NULL")
    early.write.mode("overwrite").parquet(f"{folder}/trips.parquet")
    assert _rows(queries.stream_trip_ingest(spark, folder)) == _rows(cleaning.clean_trips(with_null_tokens(early)))
    root = jobs.standing_folder(spark, folder, "trips", "streams/trip_ingest")
    late.write.mode("append").parquet(f"{folder}/trips.parquet")
    whole = cleaning.clean_trips(with_null_tokens(raw))
    assert _rows(queries.stream_trip_ingest(spark, folder)) == _rows(whole)
    assert _rows(queries.stream_trip_ingest(spark, folder)) == _rows(whole)
    assert jobs.standing_folder(spark, folder, "trips", "streams/trip_ingest") == root
    # Replaced files void what was built from them.
    early.write.mode("overwrite").parquet(f"{folder}/trips.parquet")
    assert _rows(queries.stream_trip_ingest(spark, folder)) == _rows(cleaning.clean_trips(with_null_tokens(early)))


def test_publish_restart_equals_one_run(spark, sf0001):
    clean_ts, _, _ = jobs.run_clean(spark, sf0001)
    clean = {t: spark.read.parquet(p) for t, p in clean_ts.current().items() if not t.startswith("_")}
    ts, _, full = jobs.run_publish(spark, sf0001, clean)
    want = _rows(jobs.publish_counts(ts, full))
    before = ts.manifest()["run_id"]
    failing = clean["passenger_load"].withColumn("trip_id", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        jobs.run_publish(spark, sf0001, {**clean, "passenger_load": failing})
    # The stopped run committed nothing: readers still see the previous version.
    assert ts.manifest()["run_id"] == before
    ts2, _, again = jobs.run_publish(spark, sf0001, clean)
    assert ts2.manifest()["run_id"] == again["run_id"] != before
    assert _rows(jobs.publish_counts(ts2, ts2.manifest())) == want
    for t in TABLES:
        keys = jobs.read_published(ts2, t).groupBy(jobs.SPECS[t].key).count().where("count > 1")
        assert keys.count() == 0


def test_csv_round_trip_and_malformed_lines(spark, sf0001):
    published = jobs.published_from_snapshot(spark, sf0001)
    _, paths = jobs.run_csv_export(spark, sf0001, published)
    for t in TABLES:
        back = jobs.read_csv_typed(spark, paths[t], t)
        assert _rows(back) == _rows(published[t])
    bad = _scratch() + "/routes"
    # A made-up export with one line carrying an extra field.
    spark.createDataFrame(
        [("route_id,route_name,start_stop,end_stop,distance_km",), ("1,A - B,A,B,10",), ("2,C - D,C,D,12,extra",)],
        "value string",
    ).coalesce(1).write.text(bad)
    with pytest.raises(Exception):
        jobs.read_csv_typed(spark, bad, "routes").collect()


def test_committed_version_is_reused(spark, sf0001):
    ts, manifest = jobs.published_snapshot(spark, sf0001)
    runs_before = ts.manifest()["run_id"]
    ts2, manifest2 = jobs.published_snapshot(spark, sf0001)
    assert manifest2["run_id"] == manifest["run_id"] == runs_before
    assert manifest2["info"]["fingerprint"] == jobs.input_fingerprint(spark, sf0001)
    # A different data folder never picks up this version.
    assert jobs.table_set(spark, sf0001.replace("sf0.001", "sf0.01"), "published").root != ts.root


def test_stream_outputs_before_any_file(spark):
    folder = _scratch()
    os.makedirs(f"{folder}/landing")
    stream = IngestStream(spark, "passenger_load", _scratch())
    stream.run(f"{folder}/landing", file_glob="*.parquet")
    assert stream.clean_rows().count() == 0
    assert stream.rejected_rows().count() == 0
    assert stream.clean_rows().columns == ["load_id", "trip_id", "stop_id", "passenger_count", "logged_at"]


def test_replaced_file_is_read_and_folders_are_streamed(spark, sf0001):
    folder = _scratch()
    for t in TABLES:
        # Tables as a cluster writes them: folders of several files.
        spark.read.parquet(f"{sf0001}/{t}.parquet").repartition(3).write.parquet(f"{folder}/{t}.parquet")
    whole = jobs.published_from_snapshot(spark, folder)["trips"].count()
    assert queries.stream_trip_ingest(spark, folder).count() == queries.clean_trips(spark, folder).count() > 0
    part = spark.read.parquet(f"{sf0001}/trips.parquet").limit(50)
    part.write.mode("overwrite").parquet(f"{folder}/trips.parquet")
    assert 0 < jobs.published_from_snapshot(spark, folder)["trips"].count() <= 50 < whole
