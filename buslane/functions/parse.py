"""Parsing of numbers, times and dates delivered as text.

Bad text becomes null instead of failing the job, and only the layouts the
depots are allowed to send are accepted, so parsing does not depend on the
session's ANSI mode or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from buslane.functions.text import WHITESPACE_CLASS

# A plain or scientific decimal with an optional sign: 12, -5, 12.5, .5, 1e1.
NUMBER = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"
# yyyy-MM-dd HH:mm:ss, T allowed as separator; a fraction of a second may follow.
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_OF_DAY = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
FRACTION = r"(?:[.][0-9]+)?"


def _padded(body: str) -> str:
    """Whole-field pattern: body with any Unicode white space around it."""
    return f"^{WHITESPACE_CLASS}*{body}{WHITESPACE_CLASS}*$"


NUMBER_PATTERN = _padded(f"({NUMBER})")
TIMESTAMP_PATTERN = _padded(f"({DATE}{TIME_OF_DAY}{FRACTION})")
TIMESTAMP_SECONDS_PATTERN = _padded(f"({DATE}{TIME_OF_DAY}){FRACTION}")
DATE_PATTERN = _padded(f"({DATE}(?:{TIME_OF_DAY}{FRACTION})?)")


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _extract(col: str | Column, pattern: str) -> Column:
    """The pattern's first group when the whole field matches, else empty text.

    One regular-expression pass does both the stripping and the layout
    check, which matters because filters repeat the expression once per
    reference.
    """
    return F.regexp_extract(_col(col), pattern, 1)


def parse_number(col: str | Column) -> Column:
    """Stripped text that is a plain or scientific decimal, as double; otherwise null."""
    return _extract(col, NUMBER_PATTERN).try_cast("double")


def parse_timestamp(col: str | Column) -> Column:
    """Stripped yyyy-MM-dd HH:mm:ss[.f] text that is a real calendar time; otherwise null."""
    return _extract(col, TIMESTAMP_PATTERN).try_cast("timestamp_ntz")


def parse_timestamp_seconds(col: str | Column) -> Column:
    """As parse_timestamp, with the fraction of a second cut off (not rounded)."""
    return _extract(col, TIMESTAMP_SECONDS_PATTERN).try_cast("timestamp_ntz")


def parse_date(col: str | Column) -> Column:
    """Date of stripped yyyy-MM-dd[ HH:mm:ss[.f]] text; the time of day must be valid too."""
    return _extract(col, DATE_PATTERN).try_cast("timestamp_ntz").cast("date")


def hour_start(col: str | Column) -> Column:
    """Start of the clock hour holding a timestamp_ntz, computed without any time zone."""
    c = _col(col)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed gap end - start in minutes, fractions of a second included, as double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)
