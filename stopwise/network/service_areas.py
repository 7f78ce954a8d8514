"""Service areas: groups of shapes dissolved into one geometry, with internal borders removed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
)

from stopwise.operators.dissolve import (
    area_and_perimeter,
    dissolve,
    join_points_to_segments,
)
from stopwise.operators.spatial import join_points_to_shapes
from stopwise.sources import scratch

# Placeholder for nulls in an area's key columns.
MISSING_KEY_LABEL = "none"


class ServiceAreas:
    """Spatial unions of shapes grouped by the `keys` columns, which are compared as strings.

    Overlaps count once, shared borders are removed, and holes remain unless another shape in the area fills them.

    Attributes:
        pieces: The materialized result of `dissolve`. Rows with `is_border` form the areas' outlines.
    """

    def __init__(self, shapes: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        key_cols = (
            coalesce(col(key).cast("string"), lit(MISSING_KEY_LABEL)).alias(key)
            for key in keys
        )
        self._shapes = shapes.select(*key_cols, "wkb_geometry")
        self.pieces = scratch.materialize(dissolve(self._shapes, keys), "outlines")

    def stops(self, located_stops: DataFrame) -> DataFrame:
        """Return each `stop_id` strictly inside each area, flagged `on_seam` if no single shape contains it.

        A seam stop lies on a dissolved internal border and not on any remaining border.
        """
        coord_cols = {"lon": "stop_lon", "lat": "stop_lat"}
        contained_stops = join_points_to_shapes(
            located_stops, self._shapes, **coord_cols
        )
        boundary_stops = join_points_to_segments(
            located_stops, self.pieces, **coord_cols
        )
        return (
            contained_stops.unionByName(boundary_stops, allowMissingColumns=True)
            .groupBy(*self._keys, "stop_id")
            .agg(
                bool_and(isnotnull("is_border")).alias("on_seam"),
                bool_or("is_border").alias("outer"),
            )
            .where("NOT (on_seam AND outer)")
            .drop("outer")
        )

    def summary(self, located_stops: DataFrame) -> DataFrame:
        """Return each service area's shape count, area and perimeter in planar degrees, and stop counts."""
        area, perimeter = area_and_perimeter()
        sizes = self.pieces.groupBy(self._keys).agg(
            area.alias("area_deg2"), perimeter.alias("outline_deg")
        )
        stop_counts = (
            self.stops(located_stops)
            .groupBy(self._keys)
            .agg(
                count("*").alias("inside_stops"),
                count_if("on_seam").alias("seam_stops"),
            )
        )
        shape_counts = self._shapes.groupBy(self._keys).agg(count("*").alias("shapes"))
        return (
            shape_counts.join(sizes, self._keys, "left")
            .join(stop_counts, self._keys, "left")
            .fillna(0)
        )
