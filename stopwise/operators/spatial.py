"""Spatial joins implemented as equi-joins on grid cells."""

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, floor, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.functions.geo import to_ecef_m, great_circle_m
from stopwise.operators.outlines import GRID_WIDTHS, STRIPS_PER_WIDTH, cut_into_strips

_EDGES_TYPE = "array<struct<x1: double, y1: double, x2: double, y2: double>>"
_STRIP_SCHEMA = f"""
    _strip struct<width: double, column: bigint, strip: bigint, west: double, east: double,
                  parts: array<struct<outer: {_EDGES_TYPE}, holes: array<{_EDGES_TYPE}>>>>"""

# Ray casting test against a ring: 1 outside, 0 on the boundary, -1 inside. Each edge crossed by an
# eastward ray flips the sign.
_CROSS_PRODUCT_SQL = "((e.x2 - e.x1) * (_y - e.y1) - (e.y2 - e.y1) * (_x - e.x1))"
_RING_SIDE_SQL = f"""aggregate({{ring}}, 1, (side, e) -> CASE
    WHEN _y < least(e.y1, e.y2) OR _y > greatest(e.y1, e.y2) THEN side
    WHEN {_CROSS_PRODUCT_SQL} = 0 AND _x >= least(e.x1, e.x2) AND _x <= greatest(e.x1, e.x2) THEN 0
    WHEN (e.y1 > _y) != (e.y2 > _y) AND ({_CROSS_PRODUCT_SQL} > 0) = (e.y2 > e.y1) THEN -side
    ELSE side END)"""

# The last predicate also references the point's columns outside its lambdas. Otherwise the optimizer can
# mistake it for a filter on the shapes alone, as happens in an application's first job.
_STRIP_CONTAINS_POINT_SQL = f"""
    _width = _strip.width
    AND floor(_x / _width) = _strip.column
    AND floor(_y / (_width / {STRIPS_PER_WIDTH})) = _strip.strip
    AND exists(IF(_x > _strip.west AND _x < _strip.east AND NOT isnan(_y), _strip.parts, array()), part ->
        {_RING_SIDE_SQL.format(ring="part.outer")} = -1
        AND forall(part.holes, hole -> {_RING_SIDE_SQL.format(ring="hole")} = 1))"""


def join_points_to_shapes(
    points: DataFrame,
    shapes: DataFrame,
    lon: str,
    lat: str,
    geometry_col: str = "wkb_geometry",
) -> DataFrame:
    """Join each point to the shapes that contain it, keeping all columns except the geometry.

    Containment is planar: strictly inside an exterior ring and outside that polygon's holes. Points
    on a boundary or without coordinates do not match. Neither side needs to fit in memory.
    """
    widths_sql = ", ".join(f"{width}D" for width in GRID_WIDTHS)
    return (
        points.selectExpr(
            "*",
            f"{lon} AS _x",
            f"{lat} AS _y",
            f"explode(array({widths_sql})) AS _width",
        )
        .join(
            _split_shapes_into_strips(shapes, geometry_col),
            expr(_STRIP_CONTAINS_POINT_SQL),
        )
        .drop("_x", "_y", "_width", "_strip")
    )


def _split_shapes_into_strips(shapes: DataFrame, geometry_col: str) -> DataFrame:
    schema = StructType(
        shapes.drop(geometry_col).schema.fields
        + StructType.fromDDL(_STRIP_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def split_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shape in batch.to_pylist():
                strips = cut_into_strips(shape.pop(geometry_col))
                rows = [{**shape, "_strip": strip} for strip in strips]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        shapes.where(col(geometry_col).isNotNull())
        .hint("rebalance")
        .mapInArrow(split_shapes, schema)
    )


def find_nearby_pairs(
    points: DataFrame, key: str, lat: str, lon: str, radius_m: float
) -> DataFrame:
    """Find all ordered pairs of distinct points within a great-circle distance of `radius_m`.

    Returns the two rows as structs `a` and `b`, plus `distance_m`. Points are indexed on a 3D grid with
    cells twice the radius wide, so a point's neighborhood overlaps at most eight cells, at any latitude
    and across the antimeridian. Each distance is computed once and emitted in both directions.
    """
    cell_size_m = 2 * radius_m + 1
    grid_coords = [coord_m / cell_size_m for coord_m in to_ecef_m(col(lat), col(lon))]
    indexed_df = points.dropna(subset=[lat, lon]).select(
        struct(*points.columns).alias("point"), array(*grid_coords).alias("at")
    )

    def get_cell(offset: tuple[float, ...]) -> Column:
        return struct(
            *(floor(col("at")[i] + offset[i]).alias(f"c{i}") for i in range(3))
        )

    neighbor_cells = array(
        *(get_cell(offset) for offset in product((-0.5, 0.5), repeat=3))
    )
    probe_df = indexed_df.select(col("point").alias("a"), inline(neighbor_cells))
    candidates_df = indexed_df.select(
        col("point").alias("b"), inline(array(get_cell((0, 0, 0))))
    )

    a, b = col("a"), col("b")
    symmetric_pairs = array(struct(a, b), struct(b.alias("a"), a.alias("b")))
    return (
        probe_df.join(candidates_df, ["c0", "c1", "c2"])
        .where(a[key] < b[key])
        .withColumn("distance_m", great_circle_m(a[lat], a[lon], b[lat], b[lon]))
        .where(col("distance_m") <= radius_m)
        .select(inline(symmetric_pairs), "distance_m")
    )
