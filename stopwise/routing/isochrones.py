"""Travel times from an origin to every stop, excluding waiting time, for isochrone maps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    forall,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from stopwise.functions.times import HOUR, MINUTE
from stopwise.network import weekdays
from stopwise.network.stops import STOP_COLUMNS
from stopwise.network.timetable import CALL_COLUMNS, deduplicate_trips
from stopwise.network.walking import slow_walk_seconds
from stopwise.operators.links import SLOT_COLUMN, Links
from stopwise.operators.search import SEARCH_COLUMN, Lookup, Step, propagate_labels
from stopwise.operators.spreading import estimate_task_count
from stopwise.routing.graph import hour_slot, filter_requested_slots
from stopwise.routing.requests import DistinctSearches

MAX_TRAVEL_SEC = 2 * HOUR
MAX_WALK_DISTANCE_M = 100.0
ALIGHTING_SEC = 30


def compute_travel_times(
    requests: DataFrame,
    stops: DataFrame,
    week_calls: DataFrame,
    walking_pairs: DataFrame,
    limit_sec: int = MAX_TRAVEL_SEC,
) -> DataFrame:
    """Compute the minimum `travel_min` from each request's origin to every stop reachable within `limit_sec`.

    Rides in the request's time window and short walks from `walking_pairs` can be combined in any order.
    """
    walks = walking_pairs.where(col("distance_m") <= MAX_WALK_DISTANCE_M).select(
        col("stop_id_a").alias("from_stop"),
        col("stop_id_b").alias("to_stop"),
        slow_walk_seconds(col("distance_m")).alias("seconds"),
    )
    slots = sequence(hour_slot(col("depart_sec")), hour_slot(col("arrive_sec")))
    rides = filter_requested_slots(
        _build_ride_links(_deduplicate_calls(week_calls)), requests, slots
    )
    links = Links(rides.unionByName(walks, allowMissingColumns=True))

    def is_in_request_window(departure_sec: Column, arrival_sec: Column) -> Column:
        return (departure_sec > col("depart_sec")) & (arrival_sec < col("arrive_sec"))

    is_walk = col("weekdays").isNull()
    is_ride_available = weekdays.includes_day(col("dow")) & is_in_request_window(
        col("first_departure"), col("last_arrival")
    )
    skips_call_in_window = exists(
        "skipped",
        lambda call: is_in_request_window(call.departure_sec, call.arrival_sec),
    )
    elapsed_sec = col("spent_sec") + col("seconds")
    step = Step(
        lookups=[
            Lookup(
                links,
                on={"from_stop": col("stop_id")},
                where=is_walk | is_ride_available,
            )
        ],
        slots=slots,
        valid=(elapsed_sec <= limit_sec) & ~skips_call_in_window.eqNullSafe(True),
        becomes={"stop_id": col("to_stop"), "spent_sec": elapsed_sec},
    )

    searches = DistinctSearches(
        requests, ["origin_stop_id", "dow", "depart_sec", "arrive_sec"]
    )
    seeds = searches.rows.withColumnRenamed("origin_stop_id", "stop_id").withColumn(
        "spent_sec", lit(0.0)
    )
    reached_stops = propagate_labels(seeds, step, {"spent_sec": F.min}).join(
        stops, "stop_id"
    )
    travel_min = (col("spent_sec") / MINUTE).alias("travel_min")
    return searches.answer(
        reached_stops.select(SEARCH_COLUMN, *STOP_COLUMNS, travel_min)
    )


def _deduplicate_calls(week_calls: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate calls. Deduplication can leave a trip with different calls on different days."""
    timed_calls = week_calls.select(
        *CALL_COLUMNS, weekdays.mask_from_flags().alias("weekdays")
    ).dropna()
    # Calls compress so well that partitions sized by bytes would each sort millions of rows several times.
    num_partitions = estimate_task_count(timed_calls.sparkSession, week_calls.count())
    return weekdays.split_day_varying_trips(
        deduplicate_trips(
            timed_calls.repartition(
                num_partitions, "stop_id", "arrival_sec", "departure_sec"
            )
        )
        # Shuffle by trip once; this aggregation and all downstream window functions reuse the partitioning.
        .repartition(num_partitions, "trip_id")
        .groupBy(*CALL_COLUMNS)
        .agg(bit_or("weekdays").alias("weekdays"))
    )


def _build_ride_links(calls: DataFrame) -> DataFrame:
    """Build the links between consecutive calls of each trip, for all time windows at once.

    A link is valid in any time window that contains both of its calls. If a trip's times are not
    monotonic, a window can exclude intermediate calls, making the calls around them consecutive.
    Such a link lists the `skipped` calls, which must all fall outside the window.
    """
    start_call = col("start")
    arrival = col("arrival_sec")
    first_departure = least(start_call.departure_sec, "departure_sec")
    last_arrival = greatest(start_call.arrival_sec, arrival)
    skipped_calls = F.slice("predecessors", col("index") + 2, size("predecessors"))

    def is_skippable(call: Column) -> Column:
        return (call.departure_sec < first_departure) | (
            call.arrival_sec > last_arrival
        )

    return (
        _with_predecessors(calls)
        .select("*", posexplode("predecessors").alias("index", "start"))
        .where(forall(skipped_calls, is_skippable))
        .select(
            start_call.stop_id.alias("from_stop"),
            col("stop_id").alias("to_stop"),
            (
                greatest(arrival - start_call.departure_sec, lit(0.0)) + ALIGHTING_SEC
            ).alias("seconds"),
            "weekdays",
            first_departure.alias("first_departure"),
            last_arrival.alias("last_arrival"),
            when(size(skipped_calls) > 0, skipped_calls).alias("skipped"),
            when(first_departure <= last_arrival, hour_slot(first_departure)).alias(
                SLOT_COLUMN
            ),
        )
    )


def _with_predecessors(calls: DataFrame) -> DataFrame:
    """Add `predecessors`, the calls that can directly precede each call in some time window.

    The list extends back to the last call that no window can skip, so it has a single element
    when the trip's times are monotonic.
    """
    sort_columns = ("stop_sequence", "arrival_sec", "departure_sec", "stop_id")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    trip_window = Window.partitionBy("trip_id", "weekdays")
    forward_window = trip_window.orderBy(*sort_columns).rowsBetween(*running_frame)
    backward_window = trip_window.orderBy(*map(desc, sort_columns)).rowsBetween(
        *running_frame
    )
    segment_window = (
        Window.partitionBy("trip_id", "weekdays", "orderly")
        .orderBy(*sort_columns)
        .rowsBetween(*running_frame)
    )

    departure = col("departure_sec")
    arrival = col("arrival_sec")
    is_in_order = (F.max(departure).over(forward_window) == departure) & (
        F.min(arrival).over(backward_window) == arrival
    )
    return (
        calls.withColumn("is_orderly", is_in_order)
        .withColumn("orderly", count_if("is_orderly").over(forward_window))
        .withColumn(
            "since",
            collect_list(struct("stop_id", departure, arrival)).over(segment_window),
        )
        .withColumn(
            "predecessors", lag("since").over(trip_window.orderBy(*sort_columns))
        )
    )
