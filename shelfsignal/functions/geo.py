"""Geospatial distance expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from shelfsignal.functions.text import ColumnLike

# The earth's radius: 3,961 miles, at 1.60934 kilometres per mile.
EARTH_RADIUS = {"mi": 3961.0, "km": 3961 * 1.60934}


def haversine_distance(
    lat1: ColumnLike,
    lon1: ColumnLike,
    lat2: ColumnLike,
    lon2: ColumnLike,
    unit: str = "km",
) -> Column:
    """Return the great-circle distance between two points, in ``km`` or ``mi``."""
    if unit not in EARTH_RADIUS:
        raise ValueError(f"unit must be one of {tuple(EARTH_RADIUS)}, not {unit!r}")
    lat1, lon1, lat2, lon2 = map(radians, (lat1, lon1, lat2, lon2))
    lat_term = sin((lat2 - lat1) / 2) ** 2
    lon_term = cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    half_chord = sqrt(lat_term + lon_term)
    return (
        2 * EARTH_RADIUS[unit] * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def cartesian_km(
    latitude: ColumnLike, longitude: ColumnLike
) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to earth-centred x, y and z coordinates in kilometres."""
    lat = radians(latitude)
    lon = radians(longitude)
    radius = EARTH_RADIUS["km"]
    return radius * cos(lat) * cos(lon), radius * cos(lat) * sin(lon), radius * sin(lat)
