"""A small random transit network for the routing tests.

Trips include loops, identical timestamps, out-of-order times and duplicates. Edge weights often tie,
and one stop is disconnected. Some requests are duplicated or cover time windows with no rides, and
Sunday's only ride departs exactly at the start of its requests' window.
"""

import random
from itertools import combinations, pairwise, product

from stopwise.routing.graph import Network
from stopwise.sources.literal import create_literal_df
from tests import exhaustive
from tests.support import collect_rows

STOPS = ["1", "2", "2:0:A", "3", "4", "5", "6", "7", "8", "10"]
NOON = 12 * 3600

_STOPS_SCHEMA = "stop_id string, stop_name string, stop_lat double, stop_lon double"
_RIDES_SCHEMA = """route_id string, dow int, from_stop string, to_stop string, arrival_sec int, travel_sec int,
    trip_id string, instance int"""
_WALKS_SCHEMA = "from_stop string, to_stop string, distance_m double, travel_sec int"
_RISK_SCHEMA = "bpuic bigint, dow int, hour int, rained boolean, mean_delay double, std_dev_delay double"
_CALLS_SCHEMA = """trip_id string, stop_id string, stop_sequence int, arrival_sec int, departure_sec int,
    monday boolean, tuesday boolean, wednesday boolean, thursday boolean, friday boolean,
    saturday boolean, sunday boolean"""
_REQUESTS_SCHEMA = """request_id bigint, origin_stop_id string, target_stop_id string, dow int, depart_sec int,
    arrive_sec int, min_confidence double, rain boolean"""


class Town:
    """Synthetic network DataFrames generated from a random seed."""

    def __init__(self, spark, seed):
        rng = random.Random(seed)
        self.rides = create_literal_df(spark, _generate_rides(rng), _RIDES_SCHEMA)
        self.walks = create_literal_df(spark, _generate_walks(rng), _WALKS_SCHEMA)
        self.rainy_risk = create_literal_df(spark, _risk(rng), _RISK_SCHEMA)
        self.calls = create_literal_df(
            spark, dict.fromkeys(_generate_calls(rng)), _CALLS_SCHEMA
        )
        self.requests = create_literal_df(
            spark, _generate_requests(rng), _REQUESTS_SCHEMA
        )
        self.pairs = self.walks.drop("travel_sec").toDF(
            "stop_id_a", "stop_id_b", "distance_m"
        )
        stop_rows = [
            (stop, None if stop == "3" else f"Stop {stop}", 47.0, 8.0) for stop in STOPS
        ]
        self.stops = create_literal_df(spark, stop_rows, _STOPS_SCHEMA)
        self.network = Network(
            self.rides, self.walks, self.rainy_risk.where("NOT rained").drop("rained")
        )

    def risky_rides(self, rained=False):
        """Return the rides as dicts, joined with the delay risk for rainy or dry days."""
        risk_rows = [
            row for row in collect_rows(self.rainy_risk) if row["rained"] == rained
        ]
        return exhaustive.with_risk(collect_rows(self.rides), risk_rows)


def _generate_rides(rng):
    trip_by_ride = {("sunday line", 7, "1", "terminus", NOON, 60): ("only trip", 1)}
    for trip_index in range(45):
        route_id, trip_key = f"line {trip_index % 5}", (
            f"t/{trip_index // 2}",
            trip_index % 2 + 1,
        )
        arrival_sec, days = NOON + 60 * rng.randrange(90), rng.choice(
            [[1], [2], [1, 2]]
        )
        for src, dst in pairwise(rng.choices(STOPS, k=5)):
            travel_sec = 60 * rng.randrange(4)
            arrival_sec += travel_sec - 600 * (rng.random() < 0.05)
            if src != dst:
                trip_by_ride |= {
                    (route_id, dow, src, dst, arrival_sec, travel_sec or 40): trip_key
                    for dow in days
                }
    return [(*ride, *trip_key) for ride, trip_key in trip_by_ride.items()]


def _generate_walks(rng):
    for stop_a, stop_b in rng.sample(list(combinations(STOPS, 2)), 9):
        distance_m = rng.choice([40.0, 84.0, 100.0, 250.0, 333.3])
        yield stop_a, stop_b, distance_m, round(distance_m / 1.4)
        yield stop_b, stop_a, distance_m, round(distance_m / 1.4)


def _risk(rng):
    for key in product(range(1, 11), (1, 2), (11, 12, 13), (False, True)):
        if rng.random() < 0.6:
            yield *key, rng.choice([0.0, 59.5, 60.0, 301.0]), rng.choice(
                [0.0, 45.0, 200.0]
            )


def _generate_calls(rng):
    def maybe_corrupt(time_sec):
        return rng.choices(
            [time_sec, time_sec - 3000, time_sec + 3000, None], [12, 1, 1, 1]
        )[0]

    for trip_index in range(30):
        arrival_sec = NOON + 60 * rng.randrange(90)
        day_flags = rng.choice([(True, False), (True, True), (False, True)])
        for sequence, stop in enumerate(rng.choices(STOPS, k=6)):
            arrival_sec += 60 * rng.randrange(4)
            stop_time = (
                stop,
                2 * sequence,
                maybe_corrupt(arrival_sec),
                maybe_corrupt(arrival_sec + 30),
            )
            other_day_flags = [False] * 5
            yield f"t{trip_index}", *stop_time, *day_flags, *other_day_flags
            if rng.random() < 0.15:
                yield f"a copy of {trip_index}", *stop_time, *day_flags, *other_day_flags
            if trip_index % 4 == 0:
                yield f"t{trip_index}", *stop_time, *reversed(
                    day_flags
                ), *other_day_flags


def _generate_requests(rng):
    requests = [
        (stop, "terminus", 7, NOON - 60, NOON + 3600, None, None) for stop in STOPS
    ]
    for _ in range(60):
        arrive_sec = NOON + 60 * rng.randrange(-10, 130)
        time_window = (arrive_sec - 60 * rng.randrange(70), arrive_sec)
        options = (
            rng.choice([None, 0.0, 0.5, 0.9, 1.0]),
            rng.choice([None, False, True]),
        )
        requests.append(
            (
                *rng.sample([*STOPS, "island"], 2),
                rng.choice([1, 1, 2, 2, 6]),
                *time_window,
                *options,
            )
        )
    return [
        (request_id, *request)
        for request_id, request in enumerate(requests + requests[-5:])
    ]
