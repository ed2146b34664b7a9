"""Geospatial expressions for coordinates (degrees) and great-circle distances (kilometres)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, radians, sin

# Mean Earth radius. All distance calculations assume a spherical Earth.
EARTH_RADIUS_KM = 6371.0


def is_finite_sql(expr: str) -> str:
    """Build a SQL predicate that is true for finite values, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({expr}) < double('inf')"


def is_finite(expr: str) -> Column:
    """Return the ``is_finite_sql`` predicate as a Column."""
    return F.expr(is_finite_sql(expr))


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Return true if the latitude is in [-90, 90] and the longitude is in [-180, 180]."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def haversine_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the great-circle distance between the points in the named columns; null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    # Rounding can push the term just outside [0, 1]. least/greatest skip nulls, hence the explicit null check.
    angle = f"2 * asin(sqrt(least(greatest({haversine}, 0), 1)))"
    return F.expr(
        f"if(isnull({lat_a} + {lng_a} + {lat_b} + {lng_b}), NULL, {angle} * {EARTH_RADIUS_KM}D)"
    )


def cartesian_km(lat: str, lng: str) -> tuple[Column, Column, Column]:
    """Convert a point to geocentric x, y and z. Euclidean distance is a lower bound on great-circle distance."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return (
        xy_radius * cos(radians(lng)),
        xy_radius * sin(radians(lng)),
        EARTH_RADIUS_KM * sin(radians(lat)),
    )


def z_order(lat: str, lng: str) -> Column:
    """Compute a Z-order (Morton) code by interleaving coordinate bits. Nearby points usually get similar codes."""
    cells = [f"floor(pmod({angle} + 180, 360) / 360 * {2**24})" for angle in (lat, lng)]
    bits = (
        f"shiftleft({cell} & {2**bit}, {bit + axis})"
        for bit in range(24)
        for axis, cell in enumerate(cells)
    )
    return F.expr(" + ".join(bits))
