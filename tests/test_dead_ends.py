"""Tests for dead-end pruning on a synthetic hub-and-spoke network."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from stopwise.operators.links import SLOT_COLUMN
from stopwise.routing import paths
from stopwise.routing.dead_ends import HUB_DEGREE_THRESHOLD_CONF, DeadEnds
from stopwise.routing.graph import Network
from stopwise.session import with_settings
from stopwise.sources.literal import create_literal_df
from tests import exhaustive
from tests.support import collect_rows
from tests.town import NOON, Town

NUM_DEAD_ENDS = 150


@pytest.fixture(scope="module")
def valleys(spark):
    """Build requests and a network of dead-end branches a-b-c, with a-c walks and hub trains at a and b."""
    town, rides, walks = Town(spark, seed=1), [], []
    for branch in range(NUM_DEAD_ENDS):
        a, b, c = (f"{name}{branch}" for name in "abc")
        trips = {
            1800: (c, b, a, "hub"),
            1700: (b, "hub"),
            600: ("hub", a, b, c),
            900: ("hub", b),
        }
        for offset_sec, stops in trips.items():
            for position, edge in enumerate(pairwise(stops)):
                rides.append(
                    (
                        "line",
                        1,
                        *edge,
                        NOON - offset_sec + 60 * position,
                        60,
                        f"{branch}-{offset_sec}",
                        1,
                    )
                )
        walks += [(a, c, 100.0, 71), (c, a, 100.0, 71)]
    endpoints = [
        ("c1", "c2"),
        ("c3", "hub"),
        ("hub", "c4"),
        ("a5", "b5"),
        ("island", "c6"),
    ]
    request_rows = [
        (request_id, *pair, 1, 0, NOON, None, None)
        for request_id, pair in enumerate(endpoints)
    ]
    edge_dfs = create_literal_df(spark, rides, town.rides.schema), create_literal_df(
        spark, walks, town.walks.schema
    )
    return create_literal_df(spark, request_rows, town.requests.schema), Network(
        *edge_dfs, town.network.risk.limit(0)
    )


def capture_reached_stops(monkeypatch, module, function_name: str) -> set[str]:
    """Spy on a search function and return a set that accumulates the stops in its results."""
    search = getattr(module, function_name)
    reached_stops = set()

    def spy(*args):
        result_df = search(*args)
        reached_stops.update(stop for (stop,) in result_df.select("stop").collect())
        return result_df

    monkeypatch.setattr(module, function_name, spy)
    return reached_stops


def test_path_search_prunes_unrelated_dead_ends(valleys, monkeypatch):
    requests, network = valleys
    reached_stops = capture_reached_stops(monkeypatch, paths, "run_to_end")
    rides = exhaustive.with_risk(collect_rows(network.rides), [])
    walks = collect_rows(network.walks)
    expected = []
    for request in collect_rows(requests):
        ranked_paths = exhaustive.all_paths(
            request, exhaustive.static_weights(request, rides, walks), limit=7200
        )
        expected += [
            (request["request_id"], rank, *path)
            for rank, path in enumerate(ranked_paths[:2], start=1)
        ]
    assert (
        sorted(paths.find_k_shortest_paths(requests, network, 2).collect()) == expected
    )
    assert len(expected) == 8 and len(reached_stops) <= 1 + 3 * 6


def test_component_between_two_hubs_is_not_a_dead_end(spark):
    spark = with_settings(spark, {HUB_DEGREE_THRESHOLD_CONF: "3"})
    pairs = ["Aa", "Ab", "Am", "mn", "nB", "Bc", "Bd", "de"]
    edges = create_literal_df(
        spark,
        [(*pair, 5) for pair in pairs],
        "from_stop string, to_stop string, slot int",
    )
    gated_edges = DeadEnds(Network(edges, edges.limit(0), None)).gated(
        edges, "from_stop", "to_stop"
    )
    assert {
        row.to_stop for row in gated_edges.where(col(SLOT_COLUMN) != 5).collect()
    } == set("abcd")
