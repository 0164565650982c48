"""Geospatial helpers. 3D Cartesian coordinates avoid edge cases at the poles and antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000
# Integer nanometres match double precision at this scale and can be bucketed with bit shifts.
_UNITS_PER_METRE = 10**9


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are non-null and in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> list[Column]:
    """Convert latitude and longitude in degrees to integer x, y and z columns in nanometres."""
    radius = float(EARTH_RADIUS_METRES * _UNITS_PER_METRE)
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
    return [
        (value * radius).cast("bigint").alias(axis)
        for axis, value in unit_vector.items()
    ]


def chord_length(distance_metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length in nanometres."""
    angle = min(distance_metres / EARTH_RADIUS_METRES, math.pi)
    return 2 * EARTH_RADIUS_METRES * _UNITS_PER_METRE * math.sin(angle / 2)
