"""Tests for the delay-state Markov chain against manual counts and brute-force enumeration of state paths."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise, product

import pytest

from stopwise.delays.propagation import DelayChain, station_patterns
from tests.support import assert_same_rows, at, table

START = at("2024-07-01 08:00")
DELAY_BY_STATE = (60, 61, 300, 301)


def report(
    trip_id, station: int, minute: int, delay_sec: int | None, event_type: str = "arr"
) -> dict:
    planned = START + timedelta(minutes=minute)
    actual = None if delay_sec is None else planned + timedelta(seconds=delay_sec)
    times = {f"{event_type}_time": planned, f"{event_type}_actual": actual}
    return {
        "operating_day": START.date(),
        "trip_id": str(trip_id),
        "bpuic": station,
        **times,
    }


def timetable(spark, *trips: list):
    calls = [
        {
            "pub_date": START.date(),
            "trip_id": str(trip_id),
            "stop_sequence": 5 * position,
            "stop_id": stop,
        }
        for trip_id, stops in enumerate(trips)
        for position, stop in enumerate(stops)
    ]
    return station_patterns(table(spark, "stop_times", calls * 2))


def test_segment_probabilities_equal_sum_over_all_state_paths(spark):
    rng = random.Random(1)
    trips = [
        [(station, rng.choice([0, 0, 1, 3])) for station in (1, 2, 3, 2, 4)]
        for _ in range(25)
    ]
    link_counts = Counter(
        (a, b, i, j) for trip in trips for (a, i), (b, j) in pairwise(trip)
    )
    global_counts = Counter(
        transition[2:] for transition in link_counts.elements()
    ) + Counter([(2, 2)])

    def transition_probability(a: int, b: int, i: int, j: int) -> float:
        prior = global_counts[i, j] / sum(global_counts[i, k] for k in range(4))
        return (link_counts[a, b, i, j] + prior) / (
            sum(link_counts[a, b, i, k] for k in range(4)) + 1
        )

    def build_expected_row(stations: tuple, from_state: int) -> dict:
        end_probs = Counter()
        for path in product([from_state], *[range(4)] * (len(stations) - 1)):
            links = zip(pairwise(stations), pairwise(path), strict=True)
            end_probs[path[-1]] += math.prod(
                transition_probability(*link, *states) for link, states in links
            )
        segment = ":".join(map(str, stations))
        return {
            "stretch": segment,
            "from_state": from_state,
            **{f"p{state}": end_probs[state] for state in range(4)},
        }

    lines = [(1, 2, 3, 2, 4, 9), (3, 2, 4, 4)]
    segments = {
        line[a:b]
        for line in lines
        for a in range(len(line))
        for b in range(a + 2, len(line) + 1)
    }
    events = [
        report(trip_id, station, minute, DELAY_BY_STATE[state])
        for trip_id, trip in enumerate(trips)
        for minute, (station, state) in enumerate(trip)
    ]
    patterns = timetable(
        spark, ["1", "2:0:A", None, "3", "2", "4", "9"], ["3", "2", "4:0:A", "4"], ["7"]
    )
    result = DelayChain(table(spark, "stop_events", events)).stretches(patterns)
    assert_same_rows(
        result,
        [
            build_expected_row(stations, state)
            for stations in segments
            for state in range(4)
        ],
    )


def test_uses_latest_report_per_call_and_skips_unreported_calls(spark):
    departure_only_event = report(1, 2, 1, None) | report(1, 2, 1, 999, "dep")
    events = [report(1, 1, 0, 0, "dep"), departure_only_event, report(1, None, 2, 0)]
    events += [report(1, 3, 3, delay_sec) for delay_sec in (0, 400, 400, None)]
    chain = DelayChain(table(spark, "stop_events", events))
    assert chain.overall == [[0, 0, 0, 1], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]]
    assert [row[:3] for row in chain.links.collect()] == [("1", "3", 1)]
    assert chain.link_table().where("from_state = 0").collect() == [
        ("1", "3", 0, 0, 0, 0, 1)
    ]


def test_transition_matrix_is_identity_without_history(spark):
    result = (
        DelayChain(table(spark, "stop_events", []))
        .stretches(timetable(spark, ["1", "2"]))
        .collect()
    )
    assert sorted(result) == [
        ("1:2", i, *(float(i == j) for j in range(4))) for i in range(4)
    ]
