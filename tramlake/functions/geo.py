"""Distance calculations for coordinates given in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin

EARTH_RADIUS_M = 6371000.0
METRES_PER_DEGREE = 111195.0


def to_ecef(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to ECEF x, y and z in metres, assuming a spherical Earth.

    These coordinates have no discontinuity at the antimeridian or the poles.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": cos(lat) * cos(lon) * EARTH_RADIUS_M,
        "y": cos(lat) * sin(lon) * EARTH_RADIUS_M,
        "z": sin(lat) * EARTH_RADIUS_M,
    }


def arc_length(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0))) * (2 * EARTH_RADIUS_M)
