"""Spherical geometry and spatial indexing functions.

Locations are represented as points ``struct<x, y, z>`` on the unit sphere and indexed by a cubic grid,
so neither the poles nor the antimeridian need special handling. The *chord distance* is the Euclidean
distance between two such points; it orders pairs exactly as the great-circle distance does.
"""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    atan2,
    conv,
    cos,
    expr,
    radians,
    sin,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")
Z_ORDER_BITS = 21


def _vector_expr(template: str) -> Column:
    return expr(
        f"struct({', '.join(f'{template.format(axis)} AS {axis}' for axis in AXES)})"
    )


def _norm_expr(template: str) -> Column:
    components = [f"({template.format(axis)})" for axis in AXES]
    return expr(
        f"sqrt({' + '.join(f'{component} * {component}' for component in components)})"
    )


def spot() -> Column:
    """Normalize ``latitude`` and ``longitude`` into a key that is equal for equivalent coordinates."""
    longitude = "CASE WHEN abs(latitude) = 90 THEN 0 WHEN longitude = -180 THEN 180 ELSE longitude END"
    return struct("latitude", expr(longitude).alias("longitude"))


def spot_to_point(coordinates_col: str) -> Column:
    """Convert a coordinate key from :func:`spot` to a point on the unit sphere."""
    lat_rad = radians(f"{coordinates_col}.latitude")
    lon_rad = radians(f"{coordinates_col}.longitude")
    return struct(
        (cos(lat_rad) * cos(lon_rad)).alias("x"),
        (cos(lat_rad) * sin(lon_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    )


def chord_distance(point: str, other: str) -> Column:
    """Return the Euclidean distance between two points."""
    return _norm_expr(f"{point}.{{0}} - {other}.{{0}}")


def km_to_chord(kilometres: float) -> float:
    """Convert a great-circle distance to a chord distance on the unit sphere."""
    return 2 * math.sin(min(kilometres / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(point: str, other: str) -> Column:
    """Return the great-circle distance, numerically stable from coincident to antipodal points."""
    return (
        2
        * EARTH_RADIUS_KM
        * atan2(
            chord_distance(point, other), _norm_expr(f"{point}.{{0}} + {other}.{{0}}")
        )
    )


def bounding_box(point: str) -> Column:
    """Aggregate points into an axis-aligned bounding box with ``low`` and ``high`` corners."""
    low = _vector_expr(f"min({point}.{{0}})")
    high = _vector_expr(f"max({point}.{{0}})")
    return struct(low.alias("low"), high.alias("high"))


def min_chord_to_box(point: str, box: str) -> Column:
    """Return a lower bound on the chord distance from ``point`` to any point in ``box``."""
    return _norm_expr(
        f"greatest({box}.low.{{0}} - {point}.{{0}}, {point}.{{0}} - {box}.high.{{0}}, 0)"
    )


def max_chord_to_box(point: str, box: str) -> Column:
    """Return an upper bound on the chord distance from ``point`` to any point in ``box``."""
    return _norm_expr(
        f"greatest({point}.{{0}} - {box}.low.{{0}}, {box}.high.{{0}} - {point}.{{0}})"
    )


def _to_sql_double(value: str | float) -> str:
    return value if isinstance(value, str) else f"{value!r}D"


def point_to_cell(point: str, cell_size: str | float) -> Column:
    """Return the grid cell containing a point. Halving ``cell_size`` splits every cell into eight."""
    return _vector_expr(f"floor(({point}.{{0}} + 1) / {_to_sql_double(cell_size)})")


def _corner_cells(low: str, high: str) -> Column:
    axis_bounds = [
        [f"{bound.format(axis)} AS {axis}" for bound in (low, high)] for axis in AXES
    ]
    cells = [
        f"struct({', '.join(corner)})" for corner in itertools.product(*axis_bounds)
    ]
    return array_distinct(expr(f"array({', '.join(cells)})"))


def covering_cells(point: str, radius: str | float, cell_size: str | float) -> Column:
    """Return the one to eight cells a ball may intersect. ``cell_size`` must exceed its diameter."""
    radius, cell_size = _to_sql_double(radius), _to_sql_double(cell_size)
    return _corner_cells(
        *[f"floor(({point}.{{0}} + 1 {sign} {radius}) / {cell_size})" for sign in "-+"]
    )


def subcells(cell: str) -> Column:
    """Return a cell's eight children, each with half its edge length."""
    return _corner_cells(f"2 * {cell}.{{0}}", f"2 * {cell}.{{0}} + 1")


def z_order(cell: Column) -> Column:
    """Interleave the low 21 bits of a cell's indices into a Morton code, which mostly preserves locality."""
    # Parsing the binary digits as octal moves each bit to every third position.
    x, y, z = (
        conv(F.bin(cell[axis] % (1 << Z_ORDER_BITS)), 8, 10).cast("long")
        for axis in AXES
    )
    return 4 * x + 2 * y + z


def curve_position(point: str) -> Column:
    """Return a point's position on the Z-order curve, at a resolution well below a millimetre."""
    coarse_cell_size = 4.0 / (1 << Z_ORDER_BITS)
    fine_cell_size = coarse_cell_size / (1 << Z_ORDER_BITS)
    return array(
        z_order(point_to_cell(point, coarse_cell_size)),
        z_order(point_to_cell(point, fine_cell_size)),
    )
