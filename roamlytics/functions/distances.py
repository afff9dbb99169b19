"""Distances on the globe."""

from __future__ import annotations

from math import atan2, cos, radians, sin, sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Kilometres along the shortest way on a sphere between two points in degrees (haversine formula)."""
    def half_chord(difference: Column) -> Column:
        return F.pow(F.sin(F.radians(difference) / 2), 2)

    h = half_chord(other_lat - lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_chord(other_lon - lon)
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(h), F.sqrt(F.greatest(1 - h, F.lit(0.0))))


def distance_km(lat: float, lon: float, other_lat: float, other_lon: float) -> float:
    """The same of plain numbers, for functions that run over ordered rows."""
    h = (sin(radians(other_lat - lat) / 2) ** 2
         + cos(radians(lat)) * cos(radians(other_lat)) * sin(radians(other_lon - lon) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(h), sqrt(max(1 - h, 0.0)))
