"""Column expressions for distances between points."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    half_chord = sqrt(
        haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    )
    return 2 * EARTH_RADIUS_M * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_ecef_m(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centred (ECEF) x, y and z in metres, assuming a sphere."""
    xy_radius = EARTH_RADIUS_M * cos(radians(lat))
    return (
        xy_radius * cos(radians(lon)),
        xy_radius * sin(radians(lon)),
        EARTH_RADIUS_M * sin(radians(lat)),
    )


def euclidean_distance(point_a: Sequence[Column], point_b: Sequence[Column]) -> Column:
    """Return the Euclidean distance between two n-dimensional points."""
    return sqrt(
        reduce(add, ((a - b) * (a - b) for a, b in zip(point_a, point_b, strict=True)))
    )
