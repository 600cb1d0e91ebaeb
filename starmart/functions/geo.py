"""Distance calculations for coordinates given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, greatest, least, lit, sqrt, when

EARTH_RADIUS_KM = 6371


def all_finite(*columns: str) -> Column:
    """Check that none of the columns is null, NaN or infinite."""
    return expr(
        " AND ".join(
            f"coalesce(abs({name}) < double('inf'), false)" for name in columns
        )
    )


def haversine_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points in km; null unless all coordinates are finite."""
    haversine = expr(
        f"""pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
            + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"""
    )
    # Floating-point error can push the value just outside [0, 1], where asin(sqrt(x)) is undefined.
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return when(
        all_finite(lat_a, lng_a, lat_b, lng_b),
        asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM),
    )
