"""Test point-in-polygon and distance joins against brute-force results."""

import math
import random
import struct
from itertools import permutations

import pytest
from stopwise.operators.outlines import decode_polygons
from stopwise.operators.spatial import find_nearby_pairs, join_points_to_shapes
from stopwise.sources.literal import create_literal_df
from tests.support import assert_same_rows, box, polygon


def find_containing_shapes(spark, shapes: dict, points: list) -> dict:
    shapes_df = create_literal_df(
        spark, shapes.items(), "shape string, wkb_geometry binary"
    )
    points_df = create_literal_df(spark, points, "x double, y double")
    shapes_by_point = {point: [] for point in points}
    for row in join_points_to_shapes(points_df, shapes_df, "x", "y").collect():
        shapes_by_point[row.x, row.y].append(row.shape)
    return {point: sorted(names) for point, names in shapes_by_point.items()}


def test_point_in_polygon_handles_holes_boundaries_multipolygons_and_both_byte_orders(
    spark,
):
    polygon_with_hole = polygon(box(0, 0, 10, 10), box(4, 4, 6, 6))
    island = polygon(box(4.5, 4.5, 5.5, 5.5), order=">")
    exclave = polygon(box(-31, -21, -30, -20))
    shapes = {
        "land": struct.pack(">BII", 0, 6, 3) + polygon_with_hole + island + exclave,
        "diamond": polygon([(8, 7), (9, 8), (8, 9), (7, 8), (8, 7)], order=">"),
        "empty": polygon(),
    }
    inside = {
        (1, 1): ["land"],
        (5, 5): ["land"],
        (-30.5, -20.5): ["land"],
        (8, 8): ["diamond", "land"],
    }
    aligned_with_vertices = dict.fromkeys(
        [(2, 4), (7.5, 7), (7.5, 9), (7, 8), (7.5, 7.5)], ["land"]
    )
    outside = dict.fromkeys(
        [(4.2, 5), (4, 5), (5, 6), (0, 3), (3, 10), (10, 10), (11, 5), (None, 1)], []
    )
    expected = inside | aligned_with_vertices | outside
    assert find_containing_shapes(spark, shapes, list(expected)) == expected


@pytest.mark.parametrize("radius", [0.002, 0.7, 80])
def test_point_in_polygon_handles_thousands_of_vertices_at_any_scale(spark, radius):
    angles = [2 * math.pi * (i % 4000) / 4000 for i in range(4001)]
    circle = polygon(
        [(8 + radius * math.cos(angle), radius * math.sin(angle)) for angle in angles]
    )
    rng = random.Random(2)
    points = [
        (8 + radius * rng.uniform(-1.1, 1.1), radius * rng.uniform(-1.1, 1.1))
        for _ in range(400)
    ]
    expected = {
        point: ["circle"] if math.dist(point, (8, 0)) < radius else []
        for point in points
    }
    assert find_containing_shapes(spark, {"circle": circle}, points) == expected


def test_decode_polygons_rejects_unsupported_geometry_types():
    with pytest.raises(ValueError):
        decode_polygons(struct.pack("<BIdd", 1, 1, 8.0, 47.0))


def test_nearby_pairs_match_brute_force_including_pole_and_antimeridian(spark):
    rng = random.Random(3)
    points = [(47 + rng.uniform(0, 0.02), 8 + rng.uniform(0, 0.03)) for _ in range(80)]
    points += [(rng.uniform(89.995, 90), rng.uniform(-180, 180)) for _ in range(20)]
    points += [(0.0, 179.999), (0.0, -179.999), points[0]]

    def haversine_m(id_a, id_b):
        (lat_a, lon_a), (lat_b, lon_b) = (
            map(math.radians, points[index]) for index in (id_a, id_b)
        )
        lon_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
        )
        return (
            2
            * 6_371_000
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
        )

    rows = [(index, *point) for index, point in enumerate([*points, (None, 8.0)])]
    pairs = find_nearby_pairs(
        create_literal_df(spark, rows, "id int, lat double, lon double"),
        "id",
        "lat",
        "lon",
        500,
    )
    ids = range(len(points))
    all_pairs = (
        {"a": a, "b": b, "distance_m": haversine_m(a, b)}
        for a, b in permutations(ids, 2)
    )
    assert_same_rows(
        pairs.selectExpr("a.id AS a", "b.id AS b", "distance_m"),
        [pair for pair in all_pairs if pair["distance_m"] <= 500],
    )


def _generate_dense_points():
    rng = random.Random(4)
    scattered = [tuple(rng.gauss(0, 30) for _ in range(3)) for _ in range(150)]
    clustered = [tuple(rng.gauss(5, 1e-7) for _ in range(3)) for _ in range(60)]
    lattice = [(200.0 + i % 3, float(i // 3), 0.0) for i in range(9)]
    return (
        scattered + clustered + lattice + [(1.0, 2.0, 3.0)] * 100 + [(9e4, -9e4, 0.0)]
    )
