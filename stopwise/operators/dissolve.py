"""Polygon union by group, represented as outline segments flagged as boundary or interior.

Whether a segment is on the union's boundary depends only on the edges at its own latitude. Edges are
therefore partitioned into narrow latitude strips, and each strip of each group is processed independently.
After decoding, no task needs to hold a whole shape, let alone a whole group.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stopwise.operators.outlines import decode_polygons

# About 430 metres. The strip height controls the amount of work per task, not the result.
STRIP_HEIGHT_DEG = 1 / 256

# A point within this distance of an edge (about 0.1 micrometres) is treated as lying on it.
TOLERANCE_DEG = 1e-12

_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
_ENDPOINT_SCHEMA = ", ".join(f"{name} double" for name in _ENDPOINT_COLUMNS)
_PAIR_BATCH_SIZE = 1 << 21


def dissolve(
    shapes_df: DataFrame,
    keys: Sequence[str],
    geometry: str = "wkb_geometry",
    strip_deg: float = STRIP_HEIGHT_DEG,
) -> DataFrame:
    """Split the outlines in each group of `keys` into segments (x1, y1, x2, y2) at their intersections.

    `is_border` is true if the union lies on only one side of a segment, which is then oriented with the union
    on its left. Segments shared by several outlines are deduplicated. A point is in the union if it is inside
    a polygon's exterior ring and outside that polygon's holes, so ring orientation doesn't matter.
    """
    outlines_df = shapes_df.where(col(geometry).isNotNull()).select(
        struct(*keys).alias("group"), geometry
    )
    group_field = outlines_df.schema["group"]
    hashed_df = (
        outlines_df.distinct()
        .select("group", xxhash64(geometry), geometry)
        .hint("rebalance")
    )
    edges_df = hashed_df.mapInArrow(
        _edges,
        StructType(
            [
                group_field,
                *StructType.fromDDL(
                    f"shape long, polygon int, ring int, {_ENDPOINT_SCHEMA}"
                ),
            ]
        ),
    )
    by_strip = edges_df.withColumn(
        "strip", _explode_grid_cells("y", strip_deg)
    ).groupBy("group", "strip")
    dissolve_strip = partial(_dissolve_strip, height=strip_deg)
    schema = StructType(
        [group_field, *StructType.fromDDL(f"{_ENDPOINT_SCHEMA}, is_border boolean")]
    )
    return by_strip.applyInArrow(lambda strip: dissolve_strip(strip), schema).select(
        "group.*", *_ENDPOINT_COLUMNS, "is_border"
    )


def area_and_perimeter() -> tuple[Column, Column]:
    """Return aggregate expressions over a group's segments for the union's planar area and perimeter."""
    x1, y1, x2, y2 = (when(col("is_border"), col(name)) for name in _ENDPOINT_COLUMNS)
    return F.sum((x1 + x2) / 2 * (y2 - y1)), F.sum(hypot(x2 - x1, y2 - y1))


def join_points_to_segments(
    points_df: DataFrame, segments_df: DataFrame, lon: str, lat: str
) -> DataFrame:
    """Join each point to every segment from `dissolve` that it lies on, using grid cells as the join key."""
    x1, y1, x2, y2 = map(col, _ENDPOINT_COLUMNS)
    x = col(lon) - x1
    y = col(lat) - y1
    dx = x2 - x1
    dy = y2 - y1
    fraction = greatest(
        least(try_divide(x * dx + y * dy, dx * dx + dy * dy), lit(1.0)), lit(0.0)
    )
    grid_keys = {
        "_column": floor(col(lon) / STRIP_HEIGHT_DEG),
        "_row": floor(col(lat) / STRIP_HEIGHT_DEG),
    }
    for name, axis in zip(grid_keys, "xy", strict=True):
        segments_df = segments_df.withColumn(
            name, _explode_grid_cells(axis, STRIP_HEIGHT_DEG)
        )
    candidates_df = points_df.withColumns(grid_keys).join(segments_df, list(grid_keys))
    return candidates_df.where(
        hypot(x - fraction * dx, y - fraction * dy) <= TOLERANCE_DEG
    ).drop(*grid_keys, *_ENDPOINT_COLUMNS)


def _explode_grid_cells(axis: str, cell_size: float) -> Column:
    low, high = (func(f"{axis}1", f"{axis}2") for func in (least, greatest))
    return explode(
        sequence(
            floor((low - TOLERANCE_DEG) / cell_size),
            floor((high + TOLERANCE_DEG) / cell_size),
        )
    )


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups, shape_ids, geometries = batch.columns
        for row_index, geometry in enumerate(geometries):
            for polygon_id, rings in enumerate(decode_polygons(geometry.as_py())):
                endpoints = np.vstack(
                    [np.hstack([ring, np.roll(ring, -1, axis=0)]) for ring in rings]
                )
                ring_ids = np.repeat(
                    np.arange(len(rings), dtype=np.int32), [len(ring) for ring in rings]
                )
                row_indices = np.full(len(ring_ids), row_index)
                columns = [
                    groups.take(row_indices),
                    shape_ids.take(row_indices),
                    np.full_like(ring_ids, polygon_id),
                    ring_ids,
                    *endpoints.T,
                ]
                edges = pa.record_batch(
                    columns,
                    names=["group", "shape", "polygon", "ring", *_ENDPOINT_COLUMNS],
                )
                yield edges.filter((endpoints[:, :2] != endpoints[:, 2:]).any(axis=1))


def _dissolve_strip(edges: pa.Table, height: float) -> pa.Table:
    strip = _Strip(
        edges.sort_by(
            [
                (name, "ascending")
                for name in ("shape", "polygon", "ring", *_ENDPOINT_COLUMNS)
            ]
        )
    )
    strip_index = edges["strip"][0].as_py()
    edge, start, end = strip.pieces(strip_index * height, (strip_index + 1) * height)
    midpoint_batches = np.array_split(
        (start + end) / 2, 1 + len(edge) * len(edges) // _PAIR_BATCH_SIZE
    )
    first_edge, covered_east, covered_west = map(
        np.concatenate, zip(*map(strip.around, midpoint_batches), strict=True)
    )
    # For horizontal edges, "east" means north and "west" means south.
    direction = strip.step[edge]
    east_is_left = np.where(direction.imag == 0, direction.real > 0, direction.imag < 0)
    start, end = np.where(covered_east == east_is_left, [start, end], [end, start])
    group = edges["group"].take(np.zeros_like(edge))
    columns = [
        group,
        start.real,
        start.imag,
        end.real,
        end.imag,
        covered_east != covered_west,
    ]
    return pa.table(columns, names=["group", *_ENDPOINT_COLUMNS, "is_border"]).filter(
        first_edge == edge
    )


class _Strip:
    """The edges that overlap one strip, sorted by ring. Points are represented as complex numbers."""

    def __init__(self, edges: pa.Table):
        x1, y1, x2, y2 = (edges[name].to_numpy() for name in _ENDPOINT_COLUMNS)
        self.start, self.end = x1 + 1j * y1, x2 + 1j * y2
        self.step = self.end - self.start
        self._xs = np.sort([x1, x2], axis=0)
        self._ys = np.sort([y1, y2], axis=0)
        ring_keys = np.column_stack(
            [edges[name].to_numpy() for name in ("shape", "polygon", "ring")]
        )
        rings, self._ring = np.unique(ring_keys, axis=0, return_inverse=True)
        self._polygon = np.unique(rings[:, :2], axis=0, return_inverse=True)[1]
        self._is_hole = rings[:, 2] > 0

    def pieces(
        self, south: float, north: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split edges at intersections and return (edge index, start, end) of the segments between the latitudes."""
        all_edges = np.arange(len(self.start))
        non_horizontal = np.flatnonzero(self.step.imag)
        splits = [
            (all_edges, np.zeros(len(all_edges))),
            (all_edges, np.ones(len(all_edges))),
        ]
        splits += [
            (
                non_horizontal,
                (y - self.start.imag[non_horizontal]) / self.step.imag[non_horizontal],
            )
            for y in (south, north)
        ]
        for batch in np.array_split(
            all_edges, 1 + len(all_edges) ** 2 // _PAIR_BATCH_SIZE
        ):
            edge_indices, batch_indices = _range_join_indices(
                self._xs[0][batch], *self._xs
            )
            splits += [
                *self._meetings(edge_indices, batch[batch_indices]),
                *self._meetings(batch[batch_indices], edge_indices),
            ]
        edge, fraction = map(np.concatenate, zip(*splits, strict=True))
        order = np.lexsort([fraction, edge])
        edge = edge[order]
        fraction = fraction[order].clip(0, 1)
        points = np.where(
            fraction == 1, self.end[edge], self.start[edge] + fraction * self.step[edge]
        )
        start, end = points[:-1], points[1:]
        mid_y = (start.imag + end.imag) / 2
        is_segment = (edge[:-1] == edge[1:]) & (abs(end - start) > TOLERANCE_DEG)
        in_strip = is_segment & (south <= mid_y) & (mid_y < north)
        return edge[:-1][in_strip], start[in_strip], end[in_strip]

    def around(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first edge through each point, and whether the union covers each side of that edge.

        Uses eastward ray casting. A ray starting just east or north of a point misses the edges through it,
        while one starting just west or south crosses them.
        """
        edge, point = _range_join_indices(points.imag, *self._ys)
        y, (low, high) = points.imag[point], self._ys[:, edge]
        local_coords = self._seen_from(edge, points[point])
        touches = (
            self._is_on_line(edge, local_coords)
            & (local_coords.real >= 0)
            & (local_coords.real <= 1)
        )
        is_east = (local_coords.imag > 0) == (self.step.imag[edge] > 0)
        first_edge = np.full(len(points), len(self.start))
        np.minimum.at(first_edge, point[touches], edge[touches])
        ray_hits = (low <= y) & (y < high) & is_east & ~touches, (low < y) & (
            y <= high
        ) & (is_east | touches)
        return first_edge, *(
            self._is_covered(point[hit], edge[hit], len(points)) for hit in ray_hits
        )

    def _seen_from(self, edge: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Convert points to edge-local coordinates: fraction along the edge (real) and offset to its left (imag)."""
        return (points - self.start[edge]) / self.step[edge]

    def _is_on_line(self, edge: np.ndarray, local_coords: np.ndarray) -> np.ndarray:
        return abs(local_coords.imag * self.step[edge]) <= TOLERANCE_DEG

    def _meetings(
        self, edge: np.ndarray, other: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield edge indices and the fractions along them where the paired `other` edges cross, start or end."""
        a = self._seen_from(edge, self.start[other])
        b = self._seen_from(edge, self.end[other])
        crosses = a.imag * b.imag < 0
        crossing = a.real + (b.real - a.real) * a.imag / np.where(
            crosses, a.imag - b.imag, 1
        )
        for intersects, fraction in (crosses, crossing), *(
            (self._is_on_line(edge, end), end.real) for end in (a, b)
        ):
            is_interior = intersects & (fraction > 0) & (fraction < 1)
            yield edge[is_interior], fraction[is_interior]

    def _is_covered(
        self, point: np.ndarray, crossed_edge: np.ndarray, count: int
    ) -> np.ndarray:
        """Return whether each point is inside some exterior ring and none of its holes, by the even-odd rule."""
        num_rings = len(self._is_hole)
        pair_keys, crossings = np.unique(
            point * num_rings + self._ring[crossed_edge], return_counts=True
        )
        point, ring = np.divmod(pair_keys[crossings % 2 == 1], num_rings)
        polygon_keys = point * num_rings + self._polygon[ring]
        in_hole = self._is_hole[ring]
        return np.isin(
            np.arange(count),
            np.setdiff1d(polygon_keys[~in_hole], polygon_keys[in_hole]) // num_rings,
        )


def _range_join_indices(
    values: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (range, value) index pairs where the value lies in the closed range, within tolerance."""
    order = np.argsort(values)
    starts = values[order].searchsorted(lows - TOLERANCE_DEG)
    counts = values[order].searchsorted(highs + TOLERANCE_DEG, side="right") - starts
    range_indices = np.repeat(np.arange(len(lows)), counts)
    return (
        range_indices,
        order[
            np.arange(len(range_indices))
            + (starts - np.cumsum(counts) + counts)[range_indices]
        ],
    )
