"""Earliest arrival times from an origin to each stop, using scheduled trips and walks."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, sequence

from stopwise.network import weekdays
from stopwise.network.walking import slow_walk_seconds
from stopwise.operators.links import SLOT_COLUMN, Links
from stopwise.operators.search import SEARCH_COLUMN, Lookup, Step, propagate_labels
from stopwise.routing.graph import hour_slot
from stopwise.routing.requests import DistinctSearches
from stopwise.session import run_concurrently


def earliest_arrivals(
    requests: DataFrame, week_calls: DataFrame, walking_pairs: DataFrame
) -> DataFrame:
    """Compute the earliest `arrival_sec` at each stop for each request, including waiting time.

    Each search step is either a walk from `walking_pairs` or a full ride: boarding a trip that has not
    yet departed and alighting at any of its later calls.
    """
    current_time = col("arrival_sec")
    deadline = col("arrive_sec")
    next_arrival = coalesce("exit_sec", current_time + col("walk_sec"))
    step = Step(
        lookups=run_concurrently(
            requests.sparkSession,
            [
                lambda: _build_departure_lookup(week_calls, walking_pairs),
                lambda: _build_alighting_lookup(week_calls),
            ],
        ),
        slots=sequence(hour_slot(current_time), hour_slot(deadline)),
        valid=next_arrival <= deadline,
        becomes={
            "stop_id": coalesce("exit_stop", "to_stop"),
            "arrival_sec": next_arrival,
        },
    )

    searches = DistinctSearches(
        requests, ["origin_stop_id", "dow", "depart_sec", "arrive_sec"]
    )
    start_time = col("depart_sec")
    seeds = searches.rows.withColumnRenamed("origin_stop_id", "stop_id").withColumn(
        "arrival_sec", start_time
    )
    reached_stops = propagate_labels(seeds, step, {"arrival_sec": F.min})
    return searches.answer(
        reached_stops.select(
            SEARCH_COLUMN,
            "stop_id",
            current_time,
            (current_time - start_time).alias("travel_sec"),
        )
    )


def _build_departure_lookup(week_calls: DataFrame, walking_pairs: DataFrame) -> Lookup:
    """Build a lookup of the walks from the current stop and the trips that can still be boarded there."""
    departure = col("departure_sec")
    boardings = week_calls.where(departure.isNotNull()).select(
        col("stop_id").alias("from_stop"),
        "trip_id",
        "stop_sequence",
        departure,
        weekdays.mask_from_flags().alias("weekdays"),
        hour_slot(departure).alias(SLOT_COLUMN),
    )
    walks = walking_pairs.select(
        col("stop_id_a").alias("from_stop"),
        col("stop_id_b").alias("to_stop"),
        ceil(slow_walk_seconds(col("distance_m"))).cast("int").alias("walk_sec"),
    )
    departs_in_window = departure.between(col("arrival_sec"), col("arrive_sec"))
    return Lookup(
        Links(boardings.unionByName(walks, allowMissingColumns=True)),
        on={"from_stop": col("stop_id")},
        where=departure.isNull()
        | (departs_in_window & weekdays.includes_day(col("dow"))),
    )


def _build_alighting_lookup(week_calls: DataFrame) -> Lookup:
    """Build a lookup of the later calls of the boarded trip.

    A boarding is redundant if the search also boards that trip at an earlier call that departs no later.
    Pruning these means a trip's calls are joined once rather than once per stop, unless its times decrease.
    """

    def is_boarding_needed(trip_window: WindowSpec) -> Column:
        ordered_window = trip_window.orderBy("stop_sequence", "departure_sec")
        min_prior_departure = F.min("departure_sec").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return min_prior_departure.isNull() | (
            col("departure_sec") < min_prior_departure
        )

    timed_calls = week_calls.select(
        "trip_id", "stop_sequence", "stop_id", "arrival_sec"
    ).dropna()
    return Lookup(
        Links(timed_calls.toDF("exit_trip", "exit_sequence", "exit_stop", "exit_sec")),
        # Walks never match, whatever their join key. Using the stop ID instead of null avoids data skew.
        on={"exit_trip": coalesce("trip_id", "stop_id")},
        where=expr("exit_sequence > stop_sequence AND exit_sec >= departure_sec"),
        needed=is_boarding_needed,
    )
