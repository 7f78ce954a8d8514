"""Test service counts per route and date."""

from datetime import date

from stopwise.functions.times import WEEKDAY_NAMES, Period
from stopwise.network.service import service_by_date
from tests.support import capture_join_row_counts, table


def test_services_are_joined_before_exploding_dates(spark):
    service = {"pub_date": date(2023, 12, 20), "service_id": "weekdays"}
    weekday_flags = {name: name not in ("saturday", "sunday") for name in WEEKDAY_NAMES}
    date_range = {"start_date": date(2023, 12, 10), "end_date": date(2024, 12, 14)}
    calendar_df = table(
        spark, "service_calendar", [service | weekday_flags | date_range] * 2
    )
    trips_df = table(
        spark,
        "trips",
        [service | {"route_id": "line", "trip_id": trip_id} for trip_id in "ab"],
    )
    with capture_join_row_counts(spark) as join_row_counts:
        actual = service_by_date(
            table(spark, "stop_times", []), trips_df, calendar_df, Period.of(2024)
        ).collect()
    assert len(actual) == 250 and {row.n_trips for row in actual} == {2}
    assert {row.service_date.weekday() for row in actual} == set(range(5))
    assert max(join_row_counts) <= 2
