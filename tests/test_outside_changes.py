"""Tests for routing between two synthetic stops connected only by a junction outside their district."""

from datetime import date

import pytest

from stopwise.functions.times import HOUR, MINUTE, WEEKDAY_NAMES
from stopwise.routing.queries import earliest_arrivals, journey_itineraries
from tests.support import box, polygon, table

PUBLISHED = {"pub_date": date(2024, 7, 3)}
STOPS = {
    "1": ("West", 8.1),
    "2": ("East", 8.2),
    "3": ("Junction", 8.6),
    "4": ("Beyond", 8.7),
}
TRIPS = {
    "out": {"1": "08:00:00", "3": "08:10:00"},
    "back": {"3": "08:20:00", "2": "08:30:00"},
    "elsewhere": {"3": "08:20:00", "4": "08:30:00"},
}


@pytest.fixture(scope="module")
def border_town(spark, tmp_path_factory):
    district = {
        "uuid": "home",
        "shape_level": "district",
        "wkb_geometry": polygon(box(8.0, 46.5, 8.5, 47.5)),
    }
    request = {"request_id": 1, "origin_stop_id": "1", "target_stop_id": "2", "dow": 2}
    tables = {
        "geo_shapes": [district],
        "stops": [
            PUBLISHED
            | {"stop_id": stop, "stop_name": name, "stop_lon": lon, "stop_lat": 47.0}
            for stop, (name, lon) in STOPS.items()
        ],
        "stop_times": [
            PUBLISHED
            | {"trip_id": trip, "stop_id": stop, "stop_sequence": sequence}
            | {"arrival_time": time, "departure_time": time}
            for trip, calls in TRIPS.items()
            for sequence, (stop, time) in enumerate(calls.items())
        ],
        "trips": [
            PUBLISHED | {"trip_id": trip, "route_id": trip, "service_id": "daily"}
            for trip in TRIPS
        ],
        "service_calendar": [
            PUBLISHED | {"service_id": "daily"} | dict.fromkeys(WEEKDAY_NAMES, True)
        ],
        "stop_events": [],
        "journey_requests": [
            request | {"depart_at": "07:50:00", "arrive_by": "09:00:00"}
        ],
    }
    input_dir = tmp_path_factory.mktemp("border")
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_itinerary_transfers_outside_region_only_when_enabled(spark, border_town):
    assert journey_itineraries(spark, border_town, k=1).count() == 0
    legs = journey_itineraries(spark, border_town, k=1, outside_changes=True).orderBy(
        "leg"
    )
    assert legs["from_name", "to_name"].collect() == [
        ("West", "Junction"),
        ("Junction", "East"),
    ]


def test_arrivals_include_outside_stops_only_if_served_by_region_trips(
    spark, border_town
):
    arrivals = earliest_arrivals(spark, border_town, outside_changes=True)
    arrival_by_stop = dict(arrivals["stop_id", "arrival_sec"].collect())
    assert arrival_by_stop["2"] == 8 * HOUR + 30 * MINUTE
    assert "3" in arrival_by_stop and "4" not in arrival_by_stop
