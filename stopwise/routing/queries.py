"""Journey planning queries over a directory of input tables.

`options` accepts `requests`, a DataFrame that overrides the `journey_requests` table, and the `Region`
options: region_ids, output_dir, year, resume, outside_changes and through_trips.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.defaults import FIRST_HELD_OUT_DAY, TIMETABLE_WEEK
from stopwise.delays.propagation import DelayChain
from stopwise.delays.risk import observed_risk
from stopwise.functions.times import HOUR, Period
from stopwise.network.stops import select_shapes
from stopwise.network.walking import walking_pairs
from stopwise.plans.planner import Planner
from stopwise.plans.region import OpenRegion, Region
from stopwise.plans.week import TimetableWeek
from stopwise.routing import arrivals, graph, paths, transfers
from stopwise.routing.delay_models import DelayModel, NormalDelays
from stopwise.routing.isochrones import compute_travel_times
from stopwise.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    rebind_to_session,
    run_concurrently,
    with_settings,
)
from stopwise.sources import scratch

# Default weekday and arrival time for graph queries that are not tied to a request.
DEFAULT_DOW = 4
DEFAULT_ARRIVAL_SEC = 15 * HOUR


def _create_planner(
    spark: SparkSession, data_dir: str, requests: DataFrame | None = None, **options
) -> Planner:
    return Planner(Region(spark, data_dir, **options), requests)


def _load_rides_and_risk(
    spark: SparkSession, data_dir: str, **options
) -> tuple[DataFrame, DataFrame]:
    region = Region(spark, data_dir, **options)
    region.prepare("rides", "observed_risk")
    return region.rides, region.observed_risk


def _load_requests_and_week(
    spark: SparkSession, data_dir: str, week: Period = TIMETABLE_WEEK, **options
) -> tuple[DataFrame, TimetableWeek]:
    planner = _create_planner(spark, data_dir, **options)
    outside_changes = planner.region.outside_changes
    timetable = TimetableWeek(
        spark,
        data_dir,
        options.get("region_ids"),
        week,
        outside_changes=outside_changes,
    )
    run_concurrently(spark, [lambda: planner.requests, lambda: timetable.calls])
    return planner.requests, timetable


def request_validation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each request's validation status: "ok", or the reason it cannot be planned."""
    validated_df = _create_planner(spark, data_dir, **options).check()
    return validated_df.select("request_id", "status", "depart_sec", "arrive_sec")


def routing_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    dow: int = DEFAULT_DOW,
    arrive_sec: int = DEFAULT_ARRIVAL_SEC,
    window_sec: int = graph.WINDOW_SEC,
    **options,
) -> DataFrame:
    """Return the ride edges (with delay risk) and walking edges for a weekday and arrival time."""
    network = _create_planner(spark, data_dir, **options).network
    return graph.routing_edges(network, dow, arrive_sec, window_sec)


def static_network(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the edge with the lowest risk-adjusted cost for each stop pair in `routing_edges`."""
    return graph.static_network(routing_edges(spark, data_dir, **options))


def incoming_adjacency(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the list of incoming `routing_edges` for each stop."""
    return graph.build_incoming_adjacency(routing_edges(spark, data_dir, **options))


def edge_risk_coverage(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report rides with no match in the risk table, by weekday and hour."""
    return graph.compute_risk_coverage(
        *_load_rides_and_risk(spark, data_dir, **options)
    )


def transfer_confidence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each ride's probability of making the next connection to another line."""
    return transfers.transfer_confidence(
        *_load_rides_and_risk(spark, data_dir, **options)
    )


def isochrones(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each request's travel times to stops reachable within two hours in timetable `week`."""
    requests, week = _load_requests_and_week(spark, data_dir, **options)
    return compute_travel_times(
        requests, week.stops, week.calls, walking_pairs(week.stops)
    )


def earliest_arrivals(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return each request's earliest feasible arrival time at each stop in timetable `week`."""
    requests, week = _load_requests_and_week(spark, data_dir, **options)
    return arrivals.earliest_arrivals(requests, week.calls, walking_pairs(week.stops))


def shortest_paths(
    spark: SparkSession, data_dir: str, *, with_risk: bool = True, **options
) -> DataFrame:
    """Return the stops on each request's fastest path, including expected delays, or nulls if none exists."""
    requests, network = _create_planner(spark, data_dir, **options).inputs()
    if not with_risk:
        network = replace(network, risk=network.risk.limit(0))
    best_paths_df = paths.find_k_shortest_paths(requests, network, k=1).drop(
        "path_rank"
    )
    return requests.select("request_id").join(best_paths_df, "request_id", "left")


def alternative_paths(
    spark: SparkSession, data_dir: str, *, k: int = 2, **options
) -> DataFrame:
    """Return the `k` shortest loop-free paths for each request."""
    return paths.find_k_shortest_paths(
        *_create_planner(spark, data_dir, **options).inputs(), k
    )


def journey_itineraries(
    spark: SparkSession, data_dir: str, *, k: int = 2, **options
) -> DataFrame:
    """Write and return `k` itineraries per request, with legs, times, names and success probability."""
    return _create_planner(spark, data_dir, **options).plan_itineraries(k)


def _split_train_replay_periods(
    year: Period, replay_start: date
) -> tuple[Period, Period]:
    """Split `year` into a training period and a replay period beginning on `replay_start`."""
    return Period(year.first, replay_start - timedelta(days=1)), Period(
        replay_start, year.last
    )
