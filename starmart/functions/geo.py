"""Geospatial points and distances on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def geo_point(latitude: Column, longitude: Column) -> Column:
    """Build a (latitude, longitude) struct, or null if either is null, NaN or out of range."""
    is_valid = latitude.between(-90, 90) & longitude.between(-180, 180)
    return when(
        is_valid, struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance in km between two points using the haversine formula."""

    def haversine(coordinate: str) -> Column:
        return sin(radians(end[coordinate] - start[coordinate]) / 2) ** 2

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    distance = 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))
    return when(start.isNotNull() & end.isNotNull(), distance)


def grid_cell(point: Column, cell_size_km: float) -> Column:
    """Return the (x, y, z) cell containing a point in an Earth-centred 3D Cartesian grid.

    Unlike a latitude/longitude grid, it has no discontinuity at the antimeridian or the poles.
    """
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    unit_vector = {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }
    cells_per_radius = EARTH_RADIUS_KM / cell_size_km
    return struct(
        *(
            floor(component * cells_per_radius).alias(axis)
            for axis, component in unit_vector.items()
        )
    )
