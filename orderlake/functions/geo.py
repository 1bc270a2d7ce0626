"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from orderlake.functions import ColumnOrName

EARTH_RADIUS_KM = 6371


def great_circle_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    from_lat, from_lng, to_lat, to_lng = map(
        radians, (from_lat, from_lng, to_lat, to_lng)
    )
    hav_angle = _haversine(to_lat - from_lat) + cos(from_lat) * cos(
        to_lat
    ) * _haversine(to_lng - from_lng)
    # For antipodal points, floating-point error can push the haversine just above 1, where arcsine is undefined.
    return atan2(sqrt(hav_angle), sqrt(F.abs(1 - hav_angle))) * (2 * EARTH_RADIUS_KM)


def _haversine(angle: Column) -> Column:
    return sin(angle / 2) ** 2
