"""Column expressions: parsing, stripping, exact rounding, labels and distances."""

from buslane.functions.bands import distance_band, is_weekend, time_band
from buslane.functions.geo import haversine_km
from buslane.functions.parse import (
    hour_start,
    minutes_between,
    parse_date,
    parse_number,
    parse_timestamp,
    parse_timestamp_seconds,
)
from buslane.functions.rounding import round_decimal, round_mean, round_ratio
from buslane.functions.text import NULL_TOKENS, null_tokens, strip

__all__ = [
    "NULL_TOKENS",
    "distance_band",
    "haversine_km",
    "hour_start",
    "is_weekend",
    "minutes_between",
    "null_tokens",
    "parse_date",
    "parse_number",
    "parse_timestamp",
    "parse_timestamp_seconds",
    "round_decimal",
    "round_mean",
    "round_ratio",
    "strip",
    "time_band",
]
