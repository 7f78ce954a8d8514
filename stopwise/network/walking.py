"""Walking connections between stops, based on straight-line distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from stopwise.operators.spatial import find_nearby_pairs

WALKING_RADIUS_M = 500.0
MIN_WALK_DISTANCE_M = 40.0

# The planner's graph uses the fast walking speed; estimates given to travellers use the slow one.
FAST_WALK_M_PER_SEC = 1.4
SLOW_WALK_M_PER_MIN = 50.0


def slow_walk_seconds(distance_m: Column) -> Column:
    """Return the unrounded walking time in seconds at the slow walking speed."""
    return distance_m * 60 / SLOW_WALK_M_PER_MIN


def _find_nearby_stop_pairs(stops: DataFrame, radius_m: float) -> DataFrame:
    return find_nearby_pairs(
        stops, "stop_id", lat="stop_lat", lon="stop_lon", radius_m=radius_m
    )


def walking_pairs(stops: DataFrame, radius_m: float = WALKING_RADIUS_M) -> DataFrame:
    """Return every pair of stops less than `radius_m` apart, in both directions and with stop names."""
    return (
        _find_nearby_stop_pairs(stops, radius_m)
        .where(col("distance_m") < radius_m)
        .select(
            col("a.stop_id").alias("stop_id_a"),
            col("b.stop_id").alias("stop_id_b"),
            col("a.stop_name").alias("stop_name_a"),
            col("b.stop_name").alias("stop_name_b"),
            "distance_m",
        )
    )


def walking_edges(
    stops: DataFrame,
    radius_m: float = WALKING_RADIUS_M,
    m_per_sec: float = FAST_WALK_M_PER_SEC,
) -> DataFrame:
    """Build the planner's walking edges. `MIN_WALK_DISTANCE_M` applies even to co-located platforms."""
    distance = greatest("distance_m", lit(MIN_WALK_DISTANCE_M))
    return _find_nearby_stop_pairs(
        stops.select("stop_id", "stop_lat", "stop_lon").distinct(), radius_m
    ).select(
        col("a.stop_id").alias("from_stop"),
        col("b.stop_id").alias("to_stop"),
        distance.alias("distance_m"),
        F.round(distance / m_per_sec).cast("int").alias("travel_sec"),
    )
