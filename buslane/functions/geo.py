"""Great-circle distance between stops."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km on a sphere of radius 6371.0 km by the haversine formula."""
    p1 = F.radians(lat1.cast("double"))
    p2 = F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    root = F.sqrt(a)
    # Clamp rounding noise above 1; a null coordinate keeps the distance null
    # (least() would skip the null and return the clamp value).
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(clamped)
