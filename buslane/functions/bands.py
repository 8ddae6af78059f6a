"""Labels for trips and bills: time of day band, weekend and route distance band.

The thresholds are the operator's service segments: the morning and evening
peaks, the midday lull, and the split of routes into short, medium and long
by stated distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of day (inclusive) of the two peaks and the midday band.
PEAK_HOURS = ((7, 9), (17, 19))
MIDDAY_HOURS = (10, 16)
# Distance thresholds in km: above LONG_KM is long, above MEDIUM_KM medium.
LONG_KM = 120
MEDIUM_KM = 60
# Expected fuel cost per route kilometre, in rupees.
FUEL_RATE_BAND = (2.5, 4.0)


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def time_band(ts: str | Column) -> Column:
    """peak (7-9, 17-19), midday (10-16) or off_peak, from the hour of a timestamp."""
    h = F.hour(_col(ts))
    peak = F.lit(False)
    for lo, hi in PEAK_HOURS:
        peak = peak | h.between(lo, hi)
    return (
        F.when(peak, "peak")
        .when(h.between(*MIDDAY_HOURS), "midday")
        .when(h.isNotNull(), "off_peak")
    )


def is_weekend(ts: str | Column) -> Column:
    """True for Saturday and Sunday (the calendar date of the value, no time zone)."""
    # weekday(): Monday = 0 .. Sunday = 6.
    return F.weekday(_col(ts)) >= 5


def distance_band(km: str | Column) -> Column:
    """long (> 120 km), medium (> 60 km) or short."""
    d = _col(km)
    return (
        F.when(d > LONG_KM, "long").when(d > MEDIUM_KM, "medium").when(d.isNotNull(), "short")
    )
