"""Column helpers on odd values: white space, number and time layouts, exact rounding, bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from buslane.functions import (
    distance_band,
    haversine_km,
    hour_start,
    is_weekend,
    parse_date,
    parse_number,
    parse_timestamp,
    parse_timestamp_seconds,
    round_ratio,
    strip,
    time_band,
)
from buslane.functions.text import WHITESPACE_CODEPOINTS


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_strip_removes_every_unicode_space_like_python(spark):
    spaces = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)
    assert len(WHITESPACE_CODEPOINTS) == 29
    assert all(chr(c).isspace() for c in WHITESPACE_CODEPOINTS)
    values = [spaces + "a b" + spaces, " x\t", "", None, "\u200bz"]
    got = _one(spark, values, "s string", strip)
    assert got == [v.strip() if v is not None else None for v in values]
    # The zero-width space is not white space for Python, so it stays.
    assert got[-1] == "\u200bz"


def test_parse_number_layouts(spark):
    values = ["12", " -5 ", "+3.", ".5", "1e1", "2.5E-1", "12d", "1,250.00", "inf", "NaN", "x", "", "1e", "--1", None]
    got = _one(spark, values, "s string", parse_number)
    assert got == [12.0, -5.0, 3.0, 0.5, 10.0, 0.25, None, None, None, None, None, None, None, None, None]


def test_parse_times_and_dates(spark):
    values = ["2026-01-05 08:00:00", "2026-01-05T08:00:00.25", " 2026-01-05 08:00:00 ", "2026-02-30 08:00:00",
              "2026-01-05 24:00:00", "2026-01-05", "2026-1-5 08:00:00", "0000-00-00 00:00:00", None]
    ts = _one(spark, values, "s string", parse_timestamp)
    assert ts == [dt.datetime(2026, 1, 5, 8), dt.datetime(2026, 1, 5, 8, 0, 0, 250000), dt.datetime(2026, 1, 5, 8),
                  None, None, None, None, None, None]
    cut = _one(spark, values[:2], "s string", parse_timestamp_seconds)
    assert cut == [dt.datetime(2026, 1, 5, 8), dt.datetime(2026, 1, 5, 8)]
    dates = _one(spark, ["2026-03-01", "2026-03-01 10:00:00", "2026-03-01 25:00:00", "2026-13-01", "never"],
                 "s string", parse_date)
    assert dates == [dt.date(2026, 3, 1), dt.date(2026, 3, 1), None, None, None]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [(23 * 100, 80, 1), (-1, 8, 2), (1, 8, 2), (201, 200, 2), (-201, 200, 2), (5, 0, 1), (2, 3, 0), (None, 4, 1)]
    df = spark.createDataFrame(rows, "n long, d long, k int")
    got = [
        df.where(F.col("k") == k).select(round_ratio("n", "d", k)).collect()
        for k in (0, 1, 2)
    ]
    flat = {k: [r[0] for r in got[k]] for k in (0, 1, 2)}
    assert flat[1] == [28.8, None, None]         # 28.75 -> 28.8; zero denominator -> null
    assert flat[2] == [-0.13, 0.13, 1.01, -1.01]  # 0.125 -> 0.13, -0.125 -> -0.13, 1.005 -> 1.01
    assert flat[0] == [1.0]


def test_bands_and_calendar(spark):
    times = [dt.datetime(2026, 1, 3, 6, 59), dt.datetime(2026, 1, 3, 7, 0), dt.datetime(2026, 1, 5, 9, 59),
             dt.datetime(2026, 1, 5, 10, 0), dt.datetime(2026, 1, 5, 16, 59), dt.datetime(2026, 1, 5, 17, 0),
             dt.datetime(2026, 1, 5, 20, 0), dt.datetime(2026, 1, 4, 23, 30)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    rows = df.select(time_band("t"), is_weekend("t"), hour_start("t")).collect()
    assert [r[0] for r in rows] == ["off_peak", "peak", "peak", "midday", "midday", "peak", "off_peak", "off_peak"]
    assert [r[1] for r in rows] == [True, True, False, False, False, False, False, True]
    assert rows[2][2] == dt.datetime(2026, 1, 5, 9)
    km = _one(spark, [121, 120, 61, 60, -5, None], "d int", distance_band)
    assert km == ["long", "medium", "medium", "short", "short", None]


def test_haversine_null_and_zero(spark):
    df = spark.createDataFrame([(10.0, 78.0, 10.0, 78.0), (None, 78.0, 10.0, 78.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got == [0.0, None]
