"""Stitch trips whose id changes mid-route, so that staying on board need not count as a transfer.

Segment ends are matched one-to-one with the starts of other segments, shortest wait first. Candidate pairs
are never enumerated: the endpoints of each service and station are sorted by time, each start is assigned
to the latest arrival time it could continue, and the segments in that group are paired in key order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from stopwise.functions.ids import strip_platform_suffix
from stopwise.functions.times import clock_seconds
from stopwise.operators.chains import rank_chains
from stopwise.operators.spreading import estimate_task_count
from stopwise.sources import scratch
from stopwise.sources.stages import StageStore

MAX_WAIT_SEC = 300

TRIP_KEY = ("pub_date", "trip_id")
SEGMENT_KEY = (*TRIP_KEY, "first_sequence")
CHAIN_KEY = ("pub_date", "head_trip_id", "head_sequence")

# Columns that must match between a segment and its predecessor.
SERVICE_KEY = ("pub_date", "route_id", "service_id", "direction_id")


def get_timed_calls(stop_times: DataFrame) -> DataFrame:
    """Return the distinct calls that have a stop id and parseable arrival and departure times."""
    time_checks = [
        clock_seconds(col(name)).isNotNull()
        for name in ("arrival_time", "departure_time")
    ]
    valid_rows = stop_times.where(
        col("stop_id").isNotNull() & time_checks[0] & time_checks[1]
    )
    calls = valid_rows.select(
        *TRIP_KEY, "stop_sequence", "stop_id", "arrival_time", "departure_time"
    )
    # Repartition by trip once, so that deduplication and all later per-trip steps share one shuffle.
    return calls.repartition(
        estimate_task_count(calls.sparkSession, stop_times.count()), *TRIP_KEY
    ).distinct()


def as_single_segment_trips(stop_times: DataFrame) -> DataFrame:
    """Return the output of `get_timed_calls` with each trip treated as a single segment."""
    first_sequence = F.min("stop_sequence").over(Window.partitionBy(*TRIP_KEY))
    return get_timed_calls(stop_times).withColumn("first_sequence", first_sequence)


class ThroughTrips:
    """Trip segments linked into chains, each operated by a single vehicle.

    `calls` is the output of `get_timed_calls` plus each segment's `first_sequence`. Single-call segments and
    segments whose trip is missing from `trips` are dropped. A segment may continue another with the same
    `SERVICE_KEY` if it departs from that segment's last station at most `max_wait_sec` after its arrival,
    and ends later. Pairs are matched greedily by wait time, then by the keys of the earlier and the later
    segment, provided both endpoints are still unmatched. Trip ids are not used to infer continuity.
    """

    def __init__(
        self, calls: DataFrame, trips: DataFrame, max_wait_sec: int = MAX_WAIT_SEC
    ):
        segments, segment_count = scratch.materialize_with_count(
            _build_segments(calls, trips), "pieces"
        )
        self._tasks = estimate_task_count(calls.sparkSession, 2 * segment_count)

        linked = _match_predecessors(
            _get_segment_endpoints(segments), self._tasks, max_wait_sec
        )
        ranked = rank_chains(
            linked.withColumn("position", lit(1)), ["position", "rides"]
        )
        heads = (
            linked.where("predecessor IS NULL")
            .select("item", *SEGMENT_KEY[1:])
            .toDF("head", *CHAIN_KEY[1:])
        )
        chained = segments.join(
            ranked.withColumnRenamed("rides", "rides_so_far").join(heads, "head"),
            "item",
        )
        rides_before = (col("rides_so_far") - col("rides")).alias("rides_before")
        chained = chained.select(
            *SEGMENT_KEY, *CHAIN_KEY[1:], "position", rides_before, "calls"
        )
        self._chained = scratch.materialize(chained, "chained-pieces")

    def pieces(self) -> DataFrame:
        """Return each segment with the key of its chain's first segment and its 1-based `position`."""
        return self._chained.drop("rides_before", "calls")

    def calls(self) -> DataFrame:
        """Return each chain's calls with a 1-based `stop_sequence` and the outgoing `trip_id`.

        The two calls at a segment boundary are merged, taking the stop and arrival from the earlier segment
        and the departure from the later one. The result is range-partitioned by chain.
        """
        stop_sequence = (
            (col("rides_before") + col("index") + 1).cast("int").alias("stop_sequence")
        )
        return (
            self._chained.repartitionByRange(self._tasks, *CHAIN_KEY)
            .select("*", posexplode("calls").alias("index", "call"))
            .select(
                *CHAIN_KEY, "trip_id", "position", "rides_before", "index", "call.*"
            )
            .groupBy(*CHAIN_KEY, stop_sequence)
            .agg(
                *(
                    min_by(name, "position").alias(name)
                    for name in ("stop_id", "arrival_time")
                ),
                *(
                    max_by(name, "position").alias(name)
                    for name in ("departure_time", "trip_id")
                ),
            )
        )

    def write(self, store: StageStore) -> DataFrame:
        """Write sorted calls to `through_trip_calls` and segments to `through_trips`; return the segments."""
        store.write(
            "through_trip_calls",
            self.calls().sortWithinPartitions(*CHAIN_KEY, "stop_sequence"),
        )
        return store.write("through_trips", self.pieces())


def stitch_stop_times(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return stitched calls for journey planning, using each chain's first trip id as its `trip_id`."""
    calls = ThroughTrips(as_single_segment_trips(stop_times), trips).calls()
    return calls.drop("trip_id", "head_sequence").withColumnRenamed(
        "head_trip_id", "trip_id"
    )


def _build_segments(calls: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each segment with its sorted `calls` and an `item` id that is stable only once materialized."""
    call = struct("stop_sequence", "stop_id", "arrival_time", "departure_time")
    return (
        calls.groupBy(*SEGMENT_KEY)
        .agg(sort_array(collect_list(call)).alias("calls"))
        .withColumn("rides", size("calls") - 1)
        .where("rides > 0")
        .join(
            trips.select(*TRIP_KEY, struct(*SERVICE_KEY).alias("service")).distinct(),
            list(TRIP_KEY),
        )
        .withColumn("item", monotonically_increasing_id())
    )


def _get_segment_endpoints(segments: DataFrame) -> DataFrame:
    """Return the `place` and `second` of each segment's start and end as two rows; `arrives` marks the end.

    For a start, `reach` is the latest arrival time it may continue. For an end, it is its own arrival time.
    """
    first_call = element_at("calls", 1)
    last_call = element_at("calls", -1)
    departure = clock_seconds(first_call["departure_time"])
    arrival = clock_seconds(last_call["arrival_time"])

    def choose_by_endpoint(at_start: Column, at_end: Column) -> Column:
        return when(col("arrives"), at_end).otherwise(at_start)

    start, end = col("start"), col("end")
    station = strip_platform_suffix(
        choose_by_endpoint(first_call["stop_id"], last_call["stop_id"])
    )
    timed_segments = segments.withColumns({"start": departure, "end": arrival})
    return timed_segments.withColumn("arrives", explode(lit([False, True]))).select(
        "item",
        *SEGMENT_KEY[1:],
        "rides",
        "arrives",
        struct("service.*", station.alias("station")).alias("place"),
        choose_by_endpoint(start, end).alias("second"),
        choose_by_endpoint(least(start, end - 1), end).alias("reach"),
    )


def _match_predecessors(
    endpoints: DataFrame, tasks: int, max_wait_sec: int
) -> DataFrame:
    """Return every segment start with the `item` it continues as `predecessor`, or null if unmatched.

    Each pass shuffles the unresolved endpoints once and resolves at least the shortest wait per `place`.
    """
    state = scratch.LoopState("ends")
    columns = endpoints.columns
    empty_df = endpoints.withColumn("predecessor", col("item")).limit(0)
    while endpoints is not None:
        pass_result = _run_matching_pass(
            endpoints.select(columns).repartition(tasks, "place"), max_wait_sec
        )
        state.advance(
            pass_result.where("is_open OR NOT arrives"), goes_on=col("is_open")
        )
        endpoints = state.open
        tasks = estimate_task_count(empty_df.sparkSession, state.open_count)
    return reduce(DataFrame.unionByName, state.finished or [empty_df])


def _run_matching_pass(endpoints: DataFrame, max_wait_sec: int) -> DataFrame:
    """Set `predecessor` on starts whose match is final, and flag unresolved endpoints with `is_open`.

    `meets` is the latest arrival time within a start's `reach`. A start assigned to a later arrival may go
    unmatched and fall back to an earlier one, so this pass only matches starts that depart before all such
    competitors.
    """
    is_arrival = col("arrives")
    event_sec = col("second")
    candidate_sec = col("meets")
    place_window = Window.partitionBy("place")
    latest_first_window = place_window.orderBy(candidate_sec.desc())
    queue_window = Window.partitionBy("place", candidate_sec, is_arrival).orderBy(
        event_sec, *SEGMENT_KEY[1:]
    )
    pair_window = Window.partitionBy("place", candidate_sec, "turn")

    is_eligible = ~is_arrival & (event_sec - candidate_sec <= max_wait_sec)
    min_departure = F.min(when(is_eligible, event_sec))
    competing_departure = min_departure.over(
        latest_first_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    match_flags = {
        "is_due": is_arrival
        | (
            is_eligible
            & (competing_departure.isNull() | (event_sec < competing_departure))
        ),
        "may_match": is_eligible
        | (
            is_arrival
            & (min_departure.over(latest_first_window) - event_sec <= max_wait_sec)
        ),
    }
    is_paired = count_if("is_due").over(pair_window) == 2
    return (
        endpoints.withColumn(
            "meets",
            F.max(when(is_arrival, event_sec)).over(place_window.orderBy("reach")),
        )
        .withColumns(match_flags)
        .withColumn("turn", row_number().over(queue_window))
        .select(
            *endpoints.columns,
            when(
                is_paired, F.max(when(is_arrival, col("item"))).over(pair_window)
            ).alias("predecessor"),
            (col("may_match") & ~is_paired).alias("is_open"),
        )
    )
