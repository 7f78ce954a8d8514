"""Rides: the edges between consecutive stops of a trip, used by all journey planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, row_number, struct, when

from stopwise.functions.times import BUSINESS_DAY_NAMES
from stopwise.network import weekdays

# Timetables have minute precision, so short rides between two stops often have a travel time of zero.
SAME_MINUTE_RIDE_SEC = 40

RIDE_KEY = ("route_id", "dow", "from_stop", "to_stop", "arrival_sec", "travel_sec")


def timetable_edges(schedule: DataFrame) -> DataFrame:
    """Return one row per distinct ride and weekday in `timetable.get_daytime_calls`, with trip and instance.

    Calls that differ only in trip id are deduplicated, keeping the smallest id. A reused or retimed
    trip id has several calls per stop sequence; these are numbered in time order as `instance`, and only
    calls of the same instance are linked. Self-loops and edges with negative travel time are dropped.
    """
    num_days = len(BUSINESS_DAY_NAMES)
    call_cols = ["arrival_sec", "departure_sec", "stop_id", "route_id"]
    calls = schedule.withColumn(
        "weekdays", weekdays.mask_from_flags(BUSINESS_DAY_NAMES)
    )
    deduped_calls = weekdays.min_per_day(
        calls, [*call_cols, "stop_sequence"], "trip_id", num_days
    )

    instance_window = Window.partitionBy(
        "trip_id", "weekdays", "stop_sequence"
    ).orderBy(*call_cols)
    trip_window = Window.partitionBy("trip_id", "weekdays", "instance").orderBy(
        "stop_sequence"
    )
    elapsed_sec = col("elapsed_sec")
    edges = (
        weekdays.split_day_varying_trips(deduped_calls)
        .withColumn("instance", row_number().over(instance_window))
        .select(
            "route_id",
            "arrival_sec",
            "weekdays",
            struct("trip_id", "instance").alias("vehicle"),
            lag("stop_id").over(trip_window).alias("from_stop"),
            col("stop_id").alias("to_stop"),
            (col("arrival_sec") - lag("arrival_sec").over(trip_window)).alias(
                "elapsed_sec"
            ),
        )
        .where((col("from_stop") != col("to_stop")) & (elapsed_sec >= 0))
        .withColumn(
            "travel_sec",
            when(elapsed_sec == 0, SAME_MINUTE_RIDE_SEC).otherwise(elapsed_sec),
        )
    )
    ride_cols = ["arrival_sec", "travel_sec", "from_stop", "to_stop", "route_id"]
    deduped_edges = weekdays.min_per_day(edges, ride_cols, "vehicle", num_days)
    return weekdays.explode_weekdays(deduped_edges).select(*RIDE_KEY, "vehicle.*")
