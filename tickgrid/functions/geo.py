"""Positions on the globe. A *site* is a struct of latitude and longitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
# Tolerance for bounding-box checks, so that borderline cases are decided by the great-circle distance alone.
MARGIN_KM = 1e-9


def has_valid_coordinates() -> Column:
    """Check that a row's coordinates are non-null, in range and not the placeholder (0, 0)."""
    latitude = col("latitude")
    longitude = col("longitude")
    is_valid = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    return coalesce(is_valid, lit(False))


def site() -> Column:
    """Combine a row's latitude and longitude into a struct."""
    return struct("latitude", "longitude")


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance between two sites using the haversine formula."""
    sin_half_dlat = sin(radians(b.latitude - a.latitude) / 2)
    sin_half_dlon = sin(radians(b.longitude - a.longitude) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(a.latitude)) * cos(
        radians(b.latitude)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_km(position: Column) -> dict[str, Column]:
    """Convert a site to Earth-centred Cartesian coordinates, which are continuous at the antimeridian and poles."""
    latitude = radians(position.latitude)
    longitude = radians(position.longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(arc_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )
