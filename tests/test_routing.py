"""Tests for routing searches against exhaustive enumeration on a small random network with edge cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from stopwise.operators.links import BROADCAST_THRESHOLD_CONF, SALT_COLUMN, Links
from stopwise.routing import arrivals, isochrones, itineraries, paths, transfers
from stopwise.routing.requests import validate_requests
from stopwise.sources import scratch
from tests import exhaustive
from tests.support import assert_same_rows, largest_task_share, collect_rows, table
from tests.town import STOPS, Town


@pytest.fixture(scope="module")
def town(spark):
    return Town(spark, seed=9)


@pytest.fixture
def partitioned_links(spark):
    """Treat every links table as too large to broadcast."""
    spark.conf.set(BROADCAST_THRESHOLD_CONF, "0")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_CONF)


def expected_rows_per_stop(town, column, search_fn, *inputs):
    return [
        {"request_id": request["request_id"], "stop_id": stop, column: value}
        for request in collect_rows(town.requests)
        for stop, value in search_fn(request, *inputs).items()
    ]


def test_isochrones(town):
    result = isochrones.compute_travel_times(
        town.requests, town.stops, town.calls, town.pairs
    )
    expected = expected_rows_per_stop(
        town,
        "travel_min",
        exhaustive.isochrone,
        collect_rows(town.calls),
        collect_rows(town.pairs),
    )
    known_stop_rows = [row for row in expected if row["stop_id"] in STOPS]
    assert_same_rows(
        result.select("request_id", "stop_id", "travel_min"), known_stop_rows
    )


def test_earliest_arrivals(town):
    result = arrivals.earliest_arrivals(town.requests, town.calls, town.pairs)
    inputs = (collect_rows(town.calls), collect_rows(town.pairs))
    expected = expected_rows_per_stop(
        town, "arrival_sec", exhaustive.earliest_arrivals, *inputs
    )
    assert_same_rows(result.drop("travel_sec"), expected)


def test_k_shortest_paths_and_itineraries(town):
    rides = town.risky_rides()
    walks = collect_rows(town.walks)
    expected_paths, expected_legs = [], []
    for request in collect_rows(town.requests):
        ranked_paths = exhaustive.all_paths(
            request, exhaustive.static_weights(request, rides, walks), limit=600
        )
        for rank, (total_sec, links, stops) in enumerate(ranked_paths[:3], start=1):
            path_key = {"request_id": request["request_id"], "path_rank": rank}
            expected_paths.append(
                path_key | {"total_sec": total_sec, "links": links, "stops": stops}
            )
            expected_legs += [
                path_key | leg
                for leg in exhaustive.build_itinerary(request, stops, rides, walks)
            ]

    paths_df = scratch.materialize(
        paths.find_k_shortest_paths(town.requests, town.network, 3, limit_sec=600),
        "paths",
    )
    assert_same_rows(paths_df, expected_paths)
    legs = itineraries.build_itineraries(
        paths_df, town.requests, town.network, town.stops
    )
    assert_same_rows(legs.drop("from_name", "to_name"), expected_legs)
    assert {leg["edge_type"] for leg in expected_legs} == {"transit", "walk", "none"}
    assert {"Unknown", "Stop 1"} <= {leg.to_name for leg in legs.collect()}


def assert_best_three(routes_df, requests, enumerate_routes, sort_key):
    """Assert that each request has valid, distinct routes that match the top three candidates by `sort_key`."""

    def serialize_route(route):
        return repr(
            [
                round(value, 8) if isinstance(value, float) else value
                for value in route.values()
            ]
        )

    routes_by_request = exhaustive.grouped(
        collect_rows(routes_df.orderBy("route_rank")), "request_id"
    )
    assert {len(routes) for routes in routes_by_request.values()} == {1, 2, 3}
    for request in requests:
        candidates, actual = (
            enumerate_routes(request),
            routes_by_request[request["request_id"]],
        )
        assert [route["route_rank"] for route in actual] == [1, 2, 3][: len(candidates)]
        assert list(map(sort_key, actual)) == sorted(map(sort_key, candidates))[:3]
        projected = [{name: route[name] for name in candidates[0]} for route in actual]
        assert Counter(map(serialize_route, projected)) <= Counter(
            map(serialize_route, candidates)
        )


@pytest.mark.usefixtures("partitioned_links")
def test_salting_distributes_hub_searches_across_tasks(spark):
    links = Links(
        spark.range(300).selectExpr("IF(id < 100, 0, id) AS from_stop", "id AS to_stop")
    )
    hub_searches = spark.range(200).selectExpr(
        "id AS search", "id DIV 200 AS stop", "INT(id DIV 200) AS ticket"
    )
    with links.keyed_by(["from_stop"]) as keyed_links:
        salt_matches = keyed_links.salt([col("stop")], col("search")) == col(
            SALT_COLUMN
        )
        moves = hub_searches.join(
            keyed_links.rows, expr("stop = from_stop AND ticket = slot") & salt_matches
        )
        assert (
            moves.count()
            == moves.dropDuplicates(["search", "to_stop"]).count()
            == 200 * 100
        )
        assert largest_task_share(moves) < 0.4


def test_transfer_confidence(town):
    rides, expected = town.risky_rides(), []
    for ride in rides:
        slacks = [
            exhaustive.leaves(next_ride) - ride["arrival_sec"] - 120
            for next_ride in rides
            if (next_ride["from_stop"], next_ride["dow"])
            == (ride["to_stop"], ride["dow"])
            and next_ride["route_id"] != ride["route_id"]
        ]
        if (
            slack := min((slack for slack in slacks if slack >= 0), default=None)
        ) is not None:
            expected.append(
                ride
                | {
                    "slack_sec": slack,
                    "confidence": exhaustive.on_time_probability(slack, ride),
                }
            )
    result = transfers.transfer_confidence(town.rides, town.network.risk)
    assert_same_rows(
        result, [{name: row[name] for name in result.columns} for row in expected]
    )


def test_request_validation_reports_first_error(spark, town):
    valid_request = dict(
        origin_stop_id="1",
        target_stop_id="2",
        dow=7,
        depart_at="23:30:00",
        arrive_by="24:30:00",
    )
    cases = [
        ("ok", {}),
        ("ok", {"depart_at": "24:30:00", "min_confidence": 1.0}),
        ("bad_day", {"dow": None, "arrive_by": "soon"}),
        ("bad_time", {"arrive_by": "0:30:00"}),
        ("bad_time", {"depart_at": None, "min_confidence": 2.0}),
        ("bad_confidence", {"min_confidence": -0.1, "origin_stop_id": None}),
        ("unknown_stop", {"origin_stop_id": " 1", "target_stop_id": " 1"}),
        ("unknown_stop", {"target_stop_id": None}),
        ("same_stop", {"target_stop_id": "1"}),
    ]
    requests = [
        valid_request | overrides | {"request_id": i}
        for i, (_, overrides) in enumerate(cases)
    ]
    validated_df = validate_requests(
        table(spark, "journey_requests", requests), town.stops.union(town.stops)
    )
    assert [row.status for row in validated_df.orderBy("request_id").collect()] == [
        status for status, _ in cases
    ]
