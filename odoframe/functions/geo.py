"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances on a sphere.
EARTH_RADIUS_M = 6371008.8


def distance_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres (haversine); NULL when any input is NULL.

    The haversine term is clamped to 1 with ``when`` rather than ``least`` so a
    NULL input stays NULL instead of becoming half the globe.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = F.radians(lat2 - lat1)
    dl = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius) * F.asin(F.sqrt(h))
