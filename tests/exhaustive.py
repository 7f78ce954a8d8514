"""Single-machine reference implementations of the searches and model fits, used to verify the Spark jobs.

They favour clarity over speed. Rows are dicts keyed by the column names of the library's tables.
"""

import heapq
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np

from stopwise.functions.times import WEEKDAY_NAMES


def grouped(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares and return the intercept followed by the slopes."""
    return np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]


def cross_validation_residuals(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the residuals of five-fold time series cross-validation, one row per fold."""
    fold_size, residuals = len(y) // 6, []
    for start in range(len(y) - 5 * fold_size, len(y), fold_size):
        intercept, *slopes = fit_least_squares(x[:start], y[:start])
        residuals.append((y - intercept - x @ slopes)[start : start + fold_size])
    return np.array(residuals)


def on_time_probability(slack: float, ride: dict) -> float:
    if ride["std_sec"] == 0 or slack == 0:
        return float(slack >= ride["risk_sec"])
    return math.erfc((ride["risk_sec"] - slack) / ride["std_sec"] / math.sqrt(2)) / 2


def leaves(ride: dict) -> int:
    return ride["arrival_sec"] - ride["travel_sec"]


def is_same_vehicle(ride_a: dict, ride_b: dict) -> bool:
    return (ride_a["trip_id"], ride_a["instance"]) == (
        ride_b["trip_id"],
        ride_b["instance"],
    )


def with_risk(rides: list[dict], risk: list[dict]) -> list[dict]:
    lookup = {(str(row["bpuic"]), row["dow"], row["hour"]): row for row in risk}

    def get_delay_stats(ride: dict) -> dict:
        station = ride["from_stop"].split(":")[0]
        hour = ride["arrival_sec"] // 3600
        row = lookup.get((station, ride["dow"], hour)) or lookup.get(
            (station, ride["dow"], hour - 1), {}
        )
        return {
            "risk_sec": row.get("mean_delay", 0.0),
            "std_sec": row.get("std_dev_delay", 0.0),
        }

    return [ride | get_delay_stats(ride) for ride in rides]


def filter_usable_rides(request: dict, rides: list[dict]) -> list[dict]:
    dow, end = request["dow"], request["arrive_sec"]
    return [
        ride
        for ride in rides
        if ride["dow"] == dow and 0 <= end - ride["arrival_sec"] <= 3600
    ]


def _dijkstra(source: str, cost: float, get_neighbours: Callable, limit: float) -> dict:
    settled, queue = {}, [(cost, source)]
    while queue:
        cost, stop = heapq.heappop(queue)
        if stop not in settled and cost <= limit:
            settled[stop] = cost
            for entry in get_neighbours(stop, cost):
                heapq.heappush(queue, entry)
    return settled


def isochrone(request: dict, calls: list[dict], pairs: list[dict]) -> dict[str, float]:
    """Return the travel time in minutes from the origin to each reachable stop."""
    day = WEEKDAY_NAMES[request["dow"] - 1]
    start = request["depart_sec"]
    end = request["arrive_sec"]
    calls_in_window = [
        call
        for call in calls
        if call[day]
        and None not in (call["arrival_sec"], call["departure_sec"])
        and call["departure_sec"] > start
        and call["arrival_sec"] < end
    ]
    sort_keys = ("stop_sequence", "arrival_sec", "departure_sec", "stop_id")
    duplicate_groups = grouped(calls_in_window, *sort_keys, *WEEKDAY_NAMES).values()
    deduped_calls = [
        min(group, key=lambda call: call["trip_id"]) for group in duplicate_groups
    ]
    adjacency = defaultdict(list)
    for trip in grouped(deduped_calls, "trip_id").values():
        for call, next_call in pairwise(
            sorted(trip, key=lambda call: [call[key] for key in sort_keys])
        ):
            seconds = max(next_call["arrival_sec"] - call["departure_sec"], 0) + 30
            adjacency[call["stop_id"]].append((seconds, next_call["stop_id"]))
    for pair in pairs:
        if pair["distance_m"] <= 100:
            adjacency[pair["stop_id_a"]].append(
                (pair["distance_m"] * 1.2, pair["stop_id_b"])
            )

    def get_neighbours(stop: str, elapsed_sec: float) -> list:
        return [
            (elapsed_sec + seconds, neighbour) for seconds, neighbour in adjacency[stop]
        ]

    travel_times = _dijkstra(request["origin_stop_id"], 0.0, get_neighbours, 7200)
    return {stop: seconds / 60 for stop, seconds in travel_times.items()}


def earliest_arrivals(
    request: dict, calls: list[dict], pairs: list[dict]
) -> dict[str, int]:
    active_calls = [call for call in calls if call[WEEKDAY_NAMES[request["dow"] - 1]]]
    calls_by_stop = grouped(active_calls, "stop_id")
    calls_by_trip = grouped(active_calls, "trip_id")
    walks_from = grouped(pairs, "stop_id_a")

    def get_neighbours(stop: str, current_sec: int) -> Iterator[tuple]:
        for pair in walks_from[stop]:
            yield current_sec + math.ceil(pair["distance_m"] * 60 / 50), pair[
                "stop_id_b"
            ]
        for boarding in calls_by_stop[stop]:
            if (
                boarding["departure_sec"] is None
                or boarding["departure_sec"] < current_sec
            ):
                continue
            for call in calls_by_trip[boarding["trip_id"]]:
                if (
                    call["stop_sequence"] > boarding["stop_sequence"]
                    and call["arrival_sec"] is not None
                    and call["arrival_sec"] >= boarding["departure_sec"]
                ):
                    yield call["arrival_sec"], call["stop_id"]

    return _dijkstra(
        request["origin_stop_id"],
        request["depart_sec"],
        get_neighbours,
        request["arrive_sec"],
    )


def latest_departures(
    request: dict, rides: list[dict], walks: list[dict]
) -> dict[str, int]:
    """Return the latest departure per stop, searching backwards over (stop, departure, first ride) states."""
    rides = filter_usable_rides(request, rides)
    end = request["arrive_sec"]
    rides_to = grouped(rides, "to_stop")
    walks_to = grouped(walks, "to_stop")
    latest = {}
    latest_by_walk = {}
    visited_rides = set()
    queue = [(request["target_stop_id"], end, None)]
    while queue:
        stop, departure, first_ride = queue.pop(0)
        latest[stop] = max(latest.get(stop, departure), departure)
        for walk in walks_to[stop]:
            walk_departure = departure - walk["travel_sec"]
            if walk_departure > latest_by_walk.get(walk["from_stop"], end - 3601):
                latest_by_walk[walk["from_stop"]] = walk_departure
                queue.append((walk["from_stop"], walk_departure, None))
        for ride in rides_to[stop]:
            if first_ride and is_same_vehicle(ride, first_ride):
                connects = ride["arrival_sec"] <= first_ride["arrival_sec"]
            else:
                connects = ride["arrival_sec"] <= departure and not (
                    first_ride and ride["risk_sec"] > 300
                )
            if connects and id(ride) not in visited_rides:
                visited_rides.add(id(ride))
                queue.append((ride["from_stop"], leaves(ride), ride))
    return {
        stop: departure for stop, departure in latest.items() if departure >= end - 3600
    }


def static_weights(
    request: dict, rides: list[dict], walks: list[dict]
) -> dict[str, dict[str, int]]:
    weights = defaultdict(dict)
    for edge in filter_usable_rides(request, rides) + walks:
        weight = math.floor(edge["travel_sec"] + edge.get("risk_sec", 0) + 0.5)
        outgoing = weights[edge["from_stop"]]
        outgoing[edge["to_stop"]] = min(outgoing.get(edge["to_stop"], weight), weight)
    return weights


def all_paths(request: dict, weights: dict, limit: int = 7200) -> list[tuple]:
    """Return all simple paths as (seconds, hops, stops), shortest first. For tiny graphs only."""

    def extend(cost: int, stops: list[str]) -> Iterator[tuple]:
        if stops[-1] == request["target_stop_id"]:
            yield cost, len(stops) - 1, stops
            return
        for stop, weight in weights[stops[-1]].items():
            if stop not in stops and cost + weight <= limit:
                yield from extend(cost + weight, [*stops, stop])

    return sorted(extend(0, [request["origin_stop_id"]]))


def best_paths(
    request: dict, weights: dict, k: int = 2, limit: int = 7200
) -> list[tuple]:
    """Return the first `k` of `all_paths` by repeatedly taking the shortest deviation (Yen's algorithm)."""

    def find_shortest_from(
        root: list[str], excluded_next_stops: set[str]
    ) -> Iterator[tuple]:
        queue = [(sum(weights[a][b] for a, b in pairwise(root)), len(root) - 1, root)]
        visited = set(root[:-1])
        while queue:
            cost, hops, stops = heapq.heappop(queue)
            if stops[-1] in visited or cost > limit:
                continue
            if stops[-1] == request["target_stop_id"]:
                yield cost, hops, stops
                return
            visited.add(stops[-1])
            for stop, weight in weights[stops[-1]].items():
                if stop not in visited and not (
                    stops is root and stop in excluded_next_stops
                ):
                    heapq.heappush(queue, (cost + weight, hops + 1, [*stops, stop]))

    paths = list(find_shortest_from([request["origin_stop_id"]], set()))
    while 0 < len(paths) < k:
        branches = defaultdict(set)
        for _, _, stops in paths:
            for length in range(1, len(stops)):
                branches[tuple(stops[:length])].add(stops[length])
        candidates = [
            path
            for root, used in branches.items()
            for path in find_shortest_from(list(root), used)
        ]
        if not candidates:
            break
        paths.append(min(candidates))
    return paths


def build_itinerary(
    request: dict, stops: list[str], rides: list[dict], walks: list[dict]
) -> list[dict]:
    """Return the legs of a path, scheduled backwards from the destination."""
    edges_by_link = grouped(
        filter_usable_rides(request, rides) + walks, "from_stop", "to_stop"
    )
    current_sec = request["arrive_sec"]
    confidence = 1.0
    next_ride = None
    legs = []
    for leg_number in range(len(stops) - 1, 0, -1):
        leg = {
            "leg": leg_number,
            "from_stop": stops[leg_number - 1],
            "to_stop": stops[leg_number],
        }
        candidates = []
        for edge in edges_by_link[leg["from_stop"], leg["to_stop"]]:
            if "trip_id" not in edge:
                candidates.append(((edge["travel_sec"], 1), edge, 1.0))
                continue
            stays_aboard = next_ride is not None and is_same_vehicle(edge, next_ride)
            wait = 0 if stays_aboard else current_sec - edge["arrival_sec"]
            if wait >= 0:
                ride_key = (edge["trip_id"], edge["instance"], edge["arrival_sec"])
                sort_key = (wait + edge["travel_sec"], 0, *ride_key, edge["travel_sec"])
                candidates.append(
                    (
                        sort_key,
                        edge,
                        1.0 if stays_aboard else on_time_probability(wait, edge),
                    )
                )
        if not candidates:
            null_fields = dict.fromkeys(
                ("trip_id", "depart_sec", "travel_sec", "risk_sec", "confidence")
            )
            return [*legs, leg | {"edge_type": "none"} | null_fields]
        sort_key, edge, probability = min(
            candidates, key=lambda candidate: candidate[0]
        )
        current_sec = current_sec - sort_key[0]
        confidence = confidence * probability
        next_ride = edge if "trip_id" in edge else None
        legs.append(
            leg
            | {
                "edge_type": "transit" if next_ride else "walk",
                "trip_id": edge.get("trip_id"),
            }
            | {"depart_sec": current_sec, "travel_sec": edge["travel_sec"]}
            | {"risk_sec": edge.get("risk_sec", 0.0), "confidence": confidence}
        )
    return legs


def delayed_routes(
    request: dict, rides: list[dict], min_depart_sec: float = -math.inf
) -> list[dict]:
    """Return all ride sequences departing at or after `min_depart_sec` that connect given expected delays."""
    rides_from = grouped(filter_usable_rides(request, rides), "from_stop")

    def extend(route_rides: list[dict], stops: list[str]) -> Iterator[dict]:
        last_ride = route_rides[-1]
        expected_arrival = last_ride["arrival_sec"] + last_ride["risk_sec"]
        if stops[-1] == request["target_stop_id"]:
            if expected_arrival <= request["arrive_sec"]:
                route = {
                    "depart_sec": leaves(route_rides[0]),
                    "rides": len(route_rides),
                    "stops": stops,
                }
                yield route | {"trip_ids": [ride["trip_id"] for ride in route_rides]}
            return
        for ride in rides_from[stops[-1]]:
            if is_same_vehicle(last_ride, ride):
                connects = last_ride["arrival_sec"] <= ride["arrival_sec"]
            else:
                connects = expected_arrival <= leaves(ride)
            if connects and ride["to_stop"] not in stops:
                yield from extend([*route_rides, ride], [*stops, ride["to_stop"]])

    first_rides = [
        ride
        for ride in rides_from[request["origin_stop_id"]]
        if leaves(ride) >= min_depart_sec
    ]
    return [
        route
        for ride in first_rides
        for route in extend([ride], [ride["from_stop"], ride["to_stop"]])
    ]


def normal_chance(slack: float, aboard: list[dict]) -> float:
    return on_time_probability(slack, aboard[-1])


def confident_routes(
    request: dict,
    rides: list[dict],
    walks: list[dict],
    since: float = -math.inf,
    on_time_fn=normal_chance,
) -> list[dict]:
    """Return all routes departing at or after `since` that arrive on time with the required confidence.

    `on_time_fn` takes the slack and all rides made in the current vehicle, and returns the probability that
    the delay does not exceed the slack.
    """
    routes = routes_with_boarding_stops(request, rides, walks, since, on_time_fn)
    return [
        {name: value for name, value in route.items() if name != "doors"}
        for route in routes
    ]


def routes_with_boarding_stops(
    request: dict,
    rides: list[dict],
    walks: list[dict],
    since: float = -math.inf,
    on_time_fn=normal_chance,
) -> list[dict]:
    """Return the `confident_routes`, each with its boarding and alighting stops in `doors`."""
    rides_from = grouped(filter_usable_rides(request, rides), "from_stop")
    walks_from = grouped(walks, "from_stop")
    end = request["arrive_sec"]
    target = request["target_stop_id"]
    threshold = 0.5 if request["min_confidence"] is None else request["min_confidence"]

    def extend(route: dict, aboard: list[dict]) -> Iterator[dict]:
        current_stop = route["stops"][-1]
        last_ride = aboard[-1] if aboard else None
        next_walks = [] if current_stop == target else walks_from[current_stop]
        for walk in [
            None,
            *(walk for walk in next_walks if walk["to_stop"] not in route["stops"]),
        ]:
            walk_m = walk["distance_m"] if walk else 0.0
            stops = [*route["stops"], walk["to_stop"]] if walk else route["stops"]
            for ride in [None] if stops[-1] == target else rides_from[stops[-1]]:
                extended = route | {"stops": stops, "walk_m": route["walk_m"] + walk_m}
                deadline = (leaves(ride) if ride else end) - walk_m * 60 / 50
                stays_aboard = (
                    last_ride and ride and not walk and is_same_vehicle(last_ride, ride)
                )
                if last_ride is None:
                    extended["depart_sec"] = deadline
                    extended["doors"] = {stops[-1]} if ride else set()
                elif stays_aboard:
                    if ride["arrival_sec"] < last_ride["arrival_sec"]:
                        continue
                else:
                    slack = deadline - last_ride["arrival_sec"] - (120 if ride else 0)
                    if slack < 0:
                        continue
                    extended["confidence"] *= on_time_fn(slack, aboard)
                    extended["changes"] += ride is not None
                    extended["doors"] = route["doors"] | (
                        {current_stop, stops[-1]} if ride else {current_stop}
                    )
                if (
                    extended["walk_m"] > 500
                    or extended["confidence"] < threshold
                    or extended["depart_sec"] < since
                ):
                    continue
                if ride is None:
                    yield extended
                elif ride["to_stop"] not in stops:
                    vehicle_rides = [*aboard, ride] if stays_aboard else [ride]
                    yield from extend(
                        extended | {"stops": [*stops, ride["to_stop"]]}, vehicle_rides
                    )

    initial_route = {"depart_sec": None, "walk_m": 0.0, "changes": 0, "confidence": 1.0}
    return list(extend(initial_route | {"stops": [request["origin_stop_id"]]}, []))


def through_trips(
    stop_times: list[dict],
    trips: list[dict],
    split_fn: Callable[[list], list] = lambda calls: [calls],
) -> list[dict]:
    """Split each trip's calls into segments with `split_fn` and chain them greedily, shortest layover first."""

    def parse_seconds(time_str: str | None) -> int | None:
        parts = re.fullmatch(r"([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])", time_str or "")
        return parts and 3600 * int(parts[1]) + 60 * int(parts[2]) + int(parts[3])

    service_key = itemgetter("pub_date", "route_id", "service_id", "direction_id")
    by_trip = grouped(stop_times, "pub_date", "trip_id")
    segment_ends = {}
    segment_starts = defaultdict(list)
    for trip_key, (trip, *_) in grouped(trips, "pub_date", "trip_id").items():
        parsed_calls = {
            (
                row["stop_sequence"],
                row["stop_id"],
                parse_seconds(row["arrival_time"]),
                parse_seconds(row["departure_time"]),
            )
            for row in by_trip[trip_key]
        }
        for segment in split_fn(
            sorted(call for call in parsed_calls if None not in call)
        ):
            if len(segment) > 1:
                (sequence, first_stop, _, departure), (_, last_stop, arrival, _) = (
                    segment[0],
                    segment[-1],
                )
                segment_id = (*trip_key, sequence)
                segment_ends[segment_id] = (
                    service_key(trip),
                    last_stop.split(":")[0],
                ), arrival
                segment_starts[service_key(trip), first_stop.split(":")[0]].append(
                    (segment_id, departure, arrival)
                )

    predecessors, has_successor = {}, set()
    for _, from_id, to_id in sorted(
        (departure - arrival, from_id, to_id)
        for from_id, (join_key, arrival) in segment_ends.items()
        for to_id, departure, next_arrival in segment_starts[join_key]
        if 0 <= departure - arrival <= 300 and next_arrival > arrival
    ):
        if from_id not in has_successor and to_id not in predecessors:
            predecessors[to_id] = from_id
            has_successor.add(from_id)

    def build_row(segment_id: tuple) -> dict:
        head, position = segment_id, 1
        while head in predecessors:
            head, position = predecessors[head], position + 1
        columns = (
            "pub_date",
            "trip_id",
            "first_sequence",
            "head_trip_id",
            "head_sequence",
            "position",
        )
        return dict(zip(columns, (*segment_id, *head[1:], position), strict=True))

    return [build_row(segment_id) for segment_id in segment_ends]
