"""Test polygon unions against grid cell counts and a slab decomposition using exact fractions."""

import math
import random
from fractions import Fraction
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pytest

from stopwise.network.queries import service_area_union
from stopwise.network.service_areas import ServiceAreas
from stopwise.operators.outlines import decode_polygons
from stopwise.sources.literal import create_literal_df
from tests import exhaustive
from tests.support import assert_same_rows, box, polygon, collect_rows

SHAPES_SCHEMA = "area string, wkb_geometry binary"
STOPS_SCHEMA = "stop_id string, stop_lon double, stop_lat double"
GRID_SIZE = 12


@pytest.mark.parametrize("unit", [1 / 512, (3 + 4j) / 2048, (3 + 1j) / 7000])
def test_union_of_axis_aligned_and_rotated_boxes_with_holes_matches_grid_cells(
    spark, unit
):
    def to_lon_lat(x: int, y: int) -> tuple[float, float]:
        point = 8 + 47j + complex(x, y) * unit
        return point.real, point.imag

    def find_interior_vertices(cells: set) -> set:
        return {
            (x, y)
            for x, y in cells
            if {(x - 1, y), (x, y - 1), (x - 1, y - 1)} <= cells
        }

    rng, shapes, expected = random.Random(4), [], []
    for area in map(str, range(15)):
        cell_sets = []
        for _ in range(rng.randint(1, 7)):
            (west, east), (south, north) = (
                sorted(rng.sample(range(0, GRID_SIZE + 1, 2), 2)) for _ in "xy"
            )
            rings = [box(west, south, east, north)]
            cells = set(product(range(west, east), range(south, north)))
            if min(east - west, north - south) > 2 and rng.random() < 0.5:
                rings.append(box(west + 1, south + 1, east - 1, north - 1))
                cells -= set(
                    product(range(west + 1, east - 1), range(south + 1, north - 1))
                )
            ring_coords = (
                [to_lon_lat(*vertex) for vertex in ring[:: rng.choice([1, -1])]]
                for ring in rings
            )
            shapes.append((area, polygon(*ring_coords, order=rng.choice("<>"))))
            cell_sets.append(cells)
        union = set().union(*cell_sets)
        perimeter = sum(
            len({(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)} - union)
            for x, y in union
        )
        in_union = find_interior_vertices(union)
        in_any_shape = set().union(*map(find_interior_vertices, cell_sets))
        metrics = {
            "area_deg2": len(union) * abs(unit) ** 2,
            "outline_deg": perimeter * abs(unit),
        }
        stops = {
            "inside_stops": len(in_union),
            "seam_stops": len(in_union - in_any_shape),
        }
        expected.append({"area": area, "shapes": len(cell_sets), **metrics, **stops})

    assert sum(row["seam_stops"] for row in expected) > 10
    stops = [
        (str(vertex), *to_lon_lat(*vertex))
        for vertex in product(range(GRID_SIZE + 1), repeat=2)
    ]
    areas = ServiceAreas(create_literal_df(spark, shapes, SHAPES_SCHEMA), ["area"])
    summary_df = areas.summary(create_literal_df(spark, stops, STOPS_SCHEMA))
    # Skip stop counts for inexact coordinates: rounding determines which side of a shape's boundary a stop is on.
    columns = (
        summary_df.columns
        if (unit * 2048).real.is_integer()
        else summary_df.columns[:-2]
    )
    assert_same_rows(
        summary_df.select(columns),
        [{name: row[name] for name in columns} for row in expected],
    )


def test_union_handles_filled_holes_duplicates_crossing_edges_and_empty_geometry(spark):
    frame = polygon(box(0, 0, 0.3, 0.3), box(0.1, 0.1, 0.2, 0.2))
    diamond = [(0.15, 0), (0, 0.15), (-0.15, 0)]
    shapes = [
        (None, frame),
        (None, frame),
        ("none", polygon(box(0.1, 0.1, 0.2, 0.2))),
        ("empty", polygon()),
    ]
    shapes += [
        ("star", polygon(box(-0.1, -0.1, 0.1, 0.1))),
        ("star", polygon([*diamond, (0, -0.15)])),
    ]
    stops_df = create_literal_df(
        spark, [("on the hole", 0.2, 0.15), ("on the border", 0.3, 0.15)], STOPS_SCHEMA
    )
    actual = (
        ServiceAreas(create_literal_df(spark, shapes, SHAPES_SCHEMA), ["area"])
        .summary(stops_df)
        .collect()
    )
    assert {row.area: row[1:] for row in actual} == {
        "none": pytest.approx((3, 0.09, 1.2, 1, 1)),
        "star": pytest.approx((2, 0.05, 0.4 + 0.4 * math.sqrt(2), 0, 0)),
        "empty": (1, 0, 0, 0, 0),
    }


def union_by_slabs(geometries: list[bytes]) -> tuple[float, float]:
    """Return the union's area and perimeter, splitting it into slabs at latitudes where edges end or cross."""
    edges = [
        (
            *map(Fraction, (*a, *b) if a[1] < b[1] else (*b, *a)),
            (shape_id, part_id),
            ring_id,
        )
        for shape_id, wkb in enumerate(geometries)
        for part_id, rings in enumerate(decode_polygons(wkb))
        for ring_id, vertices in enumerate(rings)
        for a, b in pairwise(vertices.tolist())
        if a[1] != b[1]
    ]
    min_ys, max_ys = (
        np.array([float(edge[index]) for edge in edges]) for index in (1, 3)
    )

    def interpolate_x(edge: tuple, y: Fraction) -> Fraction:
        return edge[0] + (edge[2] - edge[0]) * (y - edge[1]) / (edge[3] - edge[1])

    def horizontal_length(xs_below: list, xs_above: list) -> float:
        endpoints = sorted(xs_below + xs_above)
        return float(sum(endpoints[1::2]) - sum(endpoints[::2]))

    area, perimeter, prev_top = 0.0, 0.0, []
    for low, high in pairwise(map(Fraction, sorted({*min_ys, *max_ys}))):
        active_edges = [
            edges[i]
            for i in np.flatnonzero((min_ys <= float(low)) & (max_ys >= float(high)))
        ]
        x_spans = [
            (interpolate_x(edge, low), interpolate_x(edge, high))
            for edge in active_edges
        ]
        crossings = {
            (b - a) / (b - a + c - d)
            for (a, c), (b, d) in product(x_spans, repeat=2)
            if a < b and c > d
        }
        for south, north in pairwise(
            low + (high - low) * ratio for ratio in sorted({0, 1, *crossings})
        ):
            open_rings, boundary_edges = set(), []
            edges_by_x = sorted(
                (interpolate_x(edge, (south + north) / 2), edge)
                for edge in active_edges
            )
            for _, coincident_edges in groupby(edges_by_x, itemgetter(0)):
                for _, edge in coincident_edges:
                    open_rings ^= {edge[4:]}
                covering_parts = {part for part, _ in open_rings} - {
                    part for part, ring_id in open_rings if ring_id
                }
                if bool(covering_parts) != len(boundary_edges) % 2:
                    boundary_edges.append(edge)
            bottom, top = (
                [interpolate_x(edge, y) for edge in boundary_edges]
                for y in (south, north)
            )
            area += (
                (horizontal_length(bottom, []) + horizontal_length(top, []))
                / 2
                * float(north - south)
            )
            perimeter += sum(
                math.hypot(b - a, north - south)
                for a, b in zip(bottom, top, strict=True)
            )
            perimeter = perimeter + horizontal_length(prev_top, bottom)
            prev_top = top
    return area, perimeter + horizontal_length(prev_top, [])


def test_service_area_union_matches_slab_decomposition_for_each_group(
    spark, data_dir, database
):
    shapes = database.query(
        "SELECT * REPLACE (coalesce(region_code, 'none') AS region_code) FROM geo_shapes"
    )
    groups = exhaustive.grouped(shapes, "shape_level", "region_code")
    rows = collect_rows(service_area_union(spark, data_dir))
    assert len(rows) == len(groups) and sum(row["inside_stops"] for row in rows) > 0
    for row in rows:
        geometries = [
            shape["wkb_geometry"]
            for shape in groups[row["shape_level"], row["region_code"]]
        ]
        assert row["shapes"] == len(geometries)
        assert (row["area_deg2"], row["outline_deg"]) == pytest.approx(
            union_by_slabs(geometries), rel=1e-9
        )
