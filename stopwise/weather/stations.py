"""Weather station locations."""

from pyspark.sql import DataFrame

from stopwise.operators.picking import first_per_key
from stopwise.operators.spatial import join_points_to_shapes


def stations_in_shapes(stations: DataFrame, shapes: DataFrame) -> DataFrame:
    """Spatially join each distinct station position to the shapes that contain it."""
    positions = stations.select("site", "lat", "lon").distinct()
    return join_points_to_shapes(
        positions, shapes.select("uuid", "wkb_geometry"), lon="lon", lat="lat"
    )


def station_positions(stations: DataFrame) -> DataFrame:
    """Return one position per site for maps, keeping the southernmost if a site has several."""
    return first_per_key(
        stations.dropna(subset=["lat", "lon"]), ["site"], ["lat", "lon"]
    )
