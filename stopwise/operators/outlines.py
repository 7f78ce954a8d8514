"""Executor-side helpers that split a WKB polygon or multipolygon into horizontal strips of edges.

In the ray casting test, a point is inside a ring if an eastward ray crosses the ring an odd number
of times, and only edges at the point's latitude can be crossed. Each strip therefore holds everything
needed to test the points within it, and stays small even for polygons with thousands of vertices.
"""

import math
import struct
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# Grid column widths in degrees. Each shape uses the finest grid in which it spans at most
# two columns, so the number of strips is bounded for both a village and a country.
GRID_WIDTHS = tuple(4.0**power for power in range(-3, 6))
STRIPS_PER_WIDTH = 64

_POLYGON, _MULTIPOLYGON = 3, 6

Polygon = list[np.ndarray]


def decode_polygons(wkb: bytes) -> list[Polygon]:
    """Parse a 2D WKB geometry into polygons, each an exterior ring followed by its holes."""
    polygons, offset = [], 0
    while offset < len(wkb):
        byte_order = "<" if wkb[offset] else ">"
        geometry_type, num_parts = struct.unpack_from(
            f"{byte_order}II", wkb, offset + 1
        )
        offset += 9
        if geometry_type == _MULTIPOLYGON:
            continue
        if geometry_type != _POLYGON:
            raise ValueError(
                f"WKB type {geometry_type} is neither a polygon nor a multipolygon"
            )
        rings = []
        for _ in range(num_parts):
            (num_vertices,) = struct.unpack_from(f"{byte_order}I", wkb, offset)
            ring = np.frombuffer(wkb, f"{byte_order}f8", 2 * num_vertices, offset + 4)
            rings.append(ring.reshape(num_vertices, 2).astype(float))
            offset += 4 + ring.nbytes
        if rings and len(rings[0]):
            polygons.append(rings)
    return polygons


def cut_into_strips(wkb: bytes) -> Iterator[dict]:
    """Yield a shape's strips, each with its grid cell, extent, and edges grouped by polygon and ring."""
    polygons = decode_polygons(wkb)
    if not polygons:
        return
    extent = np.ptp(np.vstack([rings[0] for rings in polygons]), axis=0).max()
    width = next((width for width in GRID_WIDTHS if width >= extent), GRID_WIDTHS[-1])

    strips = defaultdict(list)
    for rings in polygons:
        exterior, *holes = (
            _group_edges_by_strip(ring, width / STRIPS_PER_WIDTH) for ring in rings
        )
        for strip, edges in exterior.items():
            hole_edges = [hole[strip] for hole in holes if strip in hole]
            strips[strip].append({"outer": edges, "holes": hole_edges})

    for strip, parts in strips.items():
        xs = [x for part in parts for edge in part["outer"] for x in edge[::2]]
        strip_fields = {
            "width": width,
            "strip": strip,
            "west": min(xs),
            "east": max(xs),
            "parts": parts,
        }
        for column in range(
            math.floor(min(xs) / width), math.floor(max(xs) / width) + 1
        ):
            yield {"column": column, **strip_fields}


def _group_edges_by_strip(ring: np.ndarray, height: float) -> dict[int, list[tuple]]:
    edges = np.hstack([ring, np.roll(ring, -1, axis=0)])
    strip_ranges = np.sort(np.floor(edges[:, 1::2] / height).astype(int), axis=1)
    edges_by_strip = defaultdict(list)
    for edge, (min_strip, max_strip) in zip(
        edges.tolist(), strip_ranges.tolist(), strict=True
    ):
        for strip in range(min_strip, max_strip + 1):
            edges_by_strip[strip].append(tuple(edge))
    return edges_by_strip
