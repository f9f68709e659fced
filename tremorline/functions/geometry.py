"""Positions and distances on a spherical Earth."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
_COLUMNS, _ROWS = 720, 360
HALF_DEGREE_CELLS = _COLUMNS * _ROWS


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are in range. Null and NaN never pass."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def unit_vector(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> list[Column]:
    """Convert a point to ``x``, ``y`` and ``z`` on the unit sphere, avoiding antimeridian and polar edge cases."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    components = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return [component.alias(axis) for axis, component in zip(AXES, components)]


def sum_of_squares(components: Sequence[Column]) -> Column:
    """Return the squared Euclidean norm of a vector."""
    return reduce(add, (component * component for component in components))


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def arc_km(squared_chord: Column) -> Column:
    """Convert a squared chord length on the unit sphere to a great-circle distance in km."""
    half_chord = sqrt(squared_chord) / 2
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def great_circle_km(vector_a: Sequence[Column], vector_b: Sequence[Column]) -> Column:
    """Return the great-circle distance in km between two unit vectors."""
    return arc_km(sum_of_squares([a - b for a, b in zip(vector_a, vector_b)]))


def grid_cell(degrees: int) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon`` for the row's position in a grid of the given spacing."""
    return [
        floor(col("latitude") / degrees).cast("int").alias("cell_lat"),
        floor(col("longitude") / degrees).cast("int").alias("cell_lon"),
    ]


def half_degree_cell() -> list[Column]:
    """Return ``cell_x`` (0 to 719, wrapping at the antimeridian) and ``cell_y`` (0 to 359) for the row's position."""
    return [
        pmod(floor(2 * col("longitude")) + _COLUMNS // 2, _COLUMNS)
        .cast("int")
        .alias("cell_x"),
        least(floor(2 * col("latitude")) + _ROWS // 2, lit(_ROWS - 1))
        .cast("int")
        .alias("cell_y"),
    ]


def half_degree_cell_id(x_offset: int = 0, y_offset: int = 0) -> Column:
    """Encode ``cell_x`` and ``cell_y`` as a single id, optionally offset by a number of cells east and north."""
    return (
        (col("cell_y") + y_offset) * _COLUMNS + pmod(col("cell_x") + x_offset, _COLUMNS)
    ).cast("bigint")
