"""Spherical geometry helpers for station coordinates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000
# Upper bound on the absolute elevation of any land on Earth.
MAX_ELEVATION_METRES = 9_000


def has_valid_coordinates() -> Column:
    """Return whether ``lon`` and ``lat`` are in range and not (0, 0), the source's placeholder for unknown."""
    lon, lat = F.col("lon"), F.col("lat")
    return lon.between(-180, 180) & lat.between(-90, 90) & ((lon != 0) | (lat != 0))


def to_cartesian(lon: Column, lat: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, which avoids special cases at the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_METRES * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_METRES * F.sin(F.radians(lat)),
    }


def arc_to_chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
