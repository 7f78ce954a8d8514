"""Derive planned connections from historical stop events and flag the missed ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, struct, when

from stopwise.functions.times import add_seconds, seconds_between
from stopwise.operators.joins import join_splittable
from stopwise.operators.picking import first_per_key, top_n_per_group

_STOP_DAY_KEY = ("operating_day", "bpuic")
CONNECTION_COLUMNS = (
    *_STOP_DAY_KEY,
    "line_id",
    "trip_id",
    "arr_time",
    "next_trip_id",
    "slack_sec",
    "missed",
)


def recorded_connections(stop_events: DataFrame, min_transfer_sec: int) -> DataFrame:
    """Match each arrival to the first departure on another line planned at least `min_transfer_sec` later.

    Ties are broken by the smallest trip id, then line id. `slack_sec` is the planned buffer, and `missed`
    is 1 if the actual gap was less than `min_transfer_sec`. Failed runs, unplanned runs and pass-through
    calls are excluded. Duplicate reports of a call are resolved to the latest actual time.
    """
    is_irregular = col("failed") | col("unplanned") | col("transit")
    calls = stop_events.dropna(subset=["bpuic", "line_id"]).where(
        ~is_irregular.eqNullSafe(True)
    )
    arrivals = (
        calls.dropna(subset=["arr_time", "arr_actual"])
        .groupBy(*_STOP_DAY_KEY, "line_id", "trip_id", "arr_time")
        .agg(F.max("arr_actual").alias("arr_actual"))
        .withColumn("moment", add_seconds(col("arr_time"), lit(min_transfer_sec)))
    )
    next_departures = _find_next_departures(
        calls.dropna(subset=["dep_time", "dep_actual"]), arrivals
    )

    connection = when(col("next.line_id") == col("line_id"), col("other")).otherwise(
        col("next")
    )
    outcome_columns = {
        "next_trip_id": connection["trip_id"],
        "slack_sec": seconds_between(col("moment"), connection["dep_time"]),
        "missed": (
            seconds_between(col("arr_actual"), connection["dep_actual"])
            < min_transfer_sec
        ).cast("int"),
    }
    joined = join_splittable(arrivals, next_departures, [*_STOP_DAY_KEY, "moment"])
    return (
        joined.where(connection.isNotNull())
        .withColumns(outcome_columns)
        .select(*CONNECTION_COLUMNS)
    )


def _find_next_departures(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For each stop and `moment` in `arrivals`, find the `next` departure and the first on an `other` line.

    An arrival's connection is always one of the two, which avoids a many-to-many join with the departures.
    Only two lines per second can qualify, so the window has at most three rows per second, even at busy stops.
    """
    departure = col("departure")
    lookup_key = [*_STOP_DAY_KEY, "moment"]
    reports = departures.select(
        *_STOP_DAY_KEY, "dep_time", "line_id", "trip_id", "dep_actual"
    )
    per_line = first_per_key(
        reports,
        [*_STOP_DAY_KEY, "dep_time", "line_id"],
        ["trip_id", desc("dep_actual")],
    )
    candidates = top_n_per_group(
        per_line, [*_STOP_DAY_KEY, "dep_time"], ["trip_id", "line_id"], 2, "place"
    ).select(
        *_STOP_DAY_KEY,
        col("dep_time").alias("moment"),
        "place",
        struct("trip_id", "line_id", "dep_time", "dep_actual").alias("departure"),
    )
    lookup_rows = arrivals.select(*lookup_key, lit(0).alias("place")).distinct()

    desc_window = Window.partitionBy(*_STOP_DAY_KEY).orderBy(
        desc("moment"), desc("place")
    )
    later_rows_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_if_other_line = when(departure["line_id"] != col("next.line_id"), col("next"))
    return (
        candidates.unionByName(lookup_rows, allowMissingColumns=True)
        .withColumn("next", last(departure, ignorenulls=True).over(later_rows_window))
        .withColumn(
            "other", last(next_if_other_line, ignorenulls=True).over(later_rows_window)
        )
        .where(departure.isNull() & col("next").isNotNull())
        .select(*lookup_key, "next", "other")
    )
