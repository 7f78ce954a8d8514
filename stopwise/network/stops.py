"""Select the stops in the chosen regions and measure their real-time data coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, lower, when

from stopwise.functions.ids import (
    is_composite_id,
    is_group_id,
    station_number,
    strip_group_prefix,
)
from stopwise.functions.times import Period
from stopwise.operators.picking import first_per_key
from stopwise.operators.spatial import join_points_to_shapes

DEFAULT_LEVEL = "district"
STOP_COLUMNS = ("stop_id", "stop_name", "stop_lat", "stop_lon")


def select_shapes(
    shapes: DataFrame, region_ids: Sequence[str] | None, level: str = DEFAULT_LEVEL
) -> DataFrame:
    """Filter shapes by UUID (case-insensitive), or by `level` if `region_ids` is None."""
    if region_ids is None:
        return shapes.where(col("shape_level") == level)
    if isinstance(region_ids, str) or not region_ids:
        raise ValueError("choose the regions as a list of at least one uuid")
    return shapes.where(lower("uuid").isin([uuid.lower() for uuid in region_ids]))


def _join_stops_to_shapes(
    stops: DataFrame, shapes: DataFrame, *shape_columns: str
) -> DataFrame:
    geometries = shapes.select(*shape_columns, "wkb_geometry")
    return join_points_to_shapes(stops, geometries, lon="stop_lon", lat="stop_lat")


def region_stops(stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each stop from `located_stops` once per region that contains it."""
    return _join_stops_to_shapes(located_stops(stops), shapes, "uuid").select(
        "stop_id", "uuid", *STOP_COLUMNS[1:]
    )


def located_stops(stops: DataFrame) -> DataFrame:
    """Return the latest record with coordinates for each stop.

    Group ids are normalized to their station id, and the station record takes precedence when
    publication dates tie. Platforms remain separate stops.
    """
    versions = stops.dropna(subset=["stop_lat", "stop_lon"]).withColumns(
        {
            "is_group": is_group_id(col("stop_id")),
            "stop_id": strip_group_prefix(col("stop_id")),
        }
    )
    return first_per_key(versions, ["stop_id"], [desc("pub_date"), "is_group"]).select(
        *STOP_COLUMNS
    )


def deduplicate_stops(stops_by_region: DataFrame) -> DataFrame:
    """Deduplicate the output of `region_stops` across regions."""
    return stops_by_region.select(*STOP_COLUMNS).distinct()


def select_stations(stops: DataFrame) -> DataFrame:
    """Return the stops whose id is a plain station number, keyed by `bpuic` to match stop events."""
    with_bpuic = stops.withColumn("bpuic", station_number(col("stop_id")))
    return with_bpuic.where(col("bpuic").isNotNull()).drop("stop_id")


def get_week_stops(stops: DataFrame, shapes: DataFrame, week: Period) -> DataFrame:
    """Return the stops from `get_base_stops` for `week` that lie within the regions."""
    return deduplicate_stops(_join_stops_to_shapes(get_base_stops(stops, week), shapes))


def get_base_stops(stops: DataFrame, week: Period) -> DataFrame:
    """Return the latest record published in `week` for each stop, excluding groups and platforms."""
    base_stops = stops.where(
        week.holds(col("pub_date")) & ~is_composite_id(col("stop_id"))
    )
    return first_per_key(base_stops, ["stop_id"], [desc("pub_date")]).select(
        *STOP_COLUMNS
    )


def expand_stops_by_shared_trips(
    seed_stops: DataFrame,
    all_stops: DataFrame,
    stop_times: DataFrame,
    pub_period: Period,
) -> DataFrame:
    """Filter `all_stops` to `seed_stops` and any stop that shares a trip with one of them."""
    calls = stop_times.where(pub_period.holds(col("pub_date"))).select(
        "trip_id", "stop_id"
    )
    seed_trip_ids = (
        calls.join(seed_stops, "stop_id", "left_semi").select("trip_id").distinct()
    )
    served_stop_ids = calls.join(seed_trip_ids, "trip_id", "left_semi").select(
        "stop_id"
    )
    return all_stops.join(
        served_stop_ids.union(seed_stops.select("stop_id")).distinct(),
        "stop_id",
        "left_semi",
    )


def realtime_stop_ids(stop_events: DataFrame, period: Period) -> DataFrame:
    """Return the `stop_id` of every station with at least one stop event in `period`."""
    return (
        stop_events.where(period.holds(col("operating_day")) & col("bpuic").isNotNull())
        .select("bpuic")
        .distinct()
        .select(col("bpuic").cast("string").alias("stop_id"))
    )


def _with_membership_flag(
    stops: DataFrame, stop_ids: DataFrame, flag_column: str
) -> DataFrame:
    flagged_stops = stops.join(
        stop_ids.withColumn(flag_column, lit(True)), "stop_id", "left"
    )
    return flagged_stops.fillna({flag_column: False})


def build_realtime_index(
    stops: DataFrame, realtime_ids: DataFrame, walk_pairs: DataFrame
) -> DataFrame:
    """Label each stop with its real-time data status and whether `walk_pairs` links it to another stop."""
    walkable_ids = walk_pairs.select(col("stop_id_a").alias("stop_id")).distinct()
    labelled_stops = _with_membership_flag(stops, realtime_ids, "reports").select(
        *STOP_COLUMNS,
        when(col("reports"), "has_data").otherwise("no_data").alias("realtime_status"),
    )
    return _with_membership_flag(labelled_stops, walkable_ids, "connected")


def region_coverage(
    stops: DataFrame, realtime_ids: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Compute each region's share of stops without real-time data, and its map bounding box and centre."""
    no_data_count = count_if(~col("reports"))
    return (
        _join_stops_to_shapes(
            _with_membership_flag(stops, realtime_ids, "reports"),
            shapes,
            "uuid",
            "shape_name",
        )
        .groupBy("uuid", "shape_name")
        .agg(
            count("*").alias("total_stops"),
            count_if("reports").alias("with_realtime"),
            no_data_count.alias("without_realtime"),
            F.round(100 * no_data_count / count("*"), 2).alias("percent_without"),
            F.min("stop_lat").alias("min_lat"),
            F.max("stop_lat").alias("max_lat"),
            F.min("stop_lon").alias("min_lon"),
            F.max("stop_lon").alias("max_lon"),
        )
        .withColumn("center_lat", (col("min_lat") + col("max_lat")) / 2)
        .withColumn("center_lon", (col("min_lon") + col("max_lon")) / 2)
    )
