"""Coordinate parsing and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

EARTH_RADIUS_KM = 6371.0
# Kilometres per degree of arc on that sphere.
KM_PER_DEGREE = 111.195

# Number text, surrounding white space and an exponent allowed; group 1 is the number.
DECIMAL_TEXT = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def parse_coordinate(text: Column, limit: float) -> Column:
    """Double value of number text within [-limit, limit], else NULL."""
    number = F.regexp_extract(text, DECIMAL_TEXT, 1)
    value = F.when(text.rlike(DECIMAL_TEXT), number.try_cast("double"))
    return F.when(F.abs(value) <= limit, value)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
