"""Example-based tests for the timetable, weather and delay jobs."""

from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.sql.functions import trunc

from stopwise.delays import punctuality, queries, recent, trajectories
from stopwise.functions.times import Period
from stopwise.network import rides, stops, walking
from stopwise.sources.literal import create_literal_df
from stopwise.weather import aggregates, rankings
from tests.support import at, box, polygon, table

YEAR = Period.of(2024)
MONDAY = date(2024, 7, 1)
MONDAY_NOON_EPOCH = 1719828000

SCHEDULE_SCHEMA = """route_id string, trip_id string, stop_sequence int, stop_id string, arrival_sec int,
    departure_sec int, monday boolean, tuesday boolean, wednesday boolean, thursday boolean, friday boolean"""


def create_downloads(spark, field, values, interval_sec=1800):
    times = count(MONDAY_NOON_EPOCH, interval_sec)
    observations = [{"valid_time_gmt": next(times), field: value} for value in values]
    documents = [
        {"site": "A", "observations": payload}
        for payload in ([*observations, None, {field: 99}], [], None)
    ]
    return table(spark, "weather_history", documents)


def test_sliding_mean_window_is_just_under_three_hours(spark):
    readings = rankings.extract_temperatures(
        create_downloads(spark, "temp", [2, 3, 3, 3, None, None, 7]), YEAR
    )
    means = [
        row.avg_temp
        for row in rankings.with_sliding_mean(readings)
        .orderBy("valid_time_gmt")
        .collect()
    ]
    assert means == pytest.approx([2, 2.5, 8 / 3, 2.75, 2.75, 2.75, 4])


def test_daily_precipitation_counts_each_hour_once(spark):
    weather_df = create_downloads(spark, "precip_hrly", [0.05, 0.04, None, 0.05])
    assert aggregates.daily_precipitation(weather_df, YEAR).collect() == [
        ("A", MONDAY, 1, 0.1, False)
    ]
    assert (
        aggregates.daily_precipitation(
            weather_df, Period.of(2024, 7), threshold_mm=0.05
        )
        .first()
        .rained
    )
    assert aggregates.daily_precipitation(weather_df, Period.of(2024, 6)).isEmpty()


def test_station_takes_precedence_over_parent_and_has_walking_edges_to_platforms(spark):
    versions = [
        ("Parent1", "Group", 0, 1.0),
        ("1", "Station", 0, 1.0),
        ("1", "Unlocated", 9, None),
        ("1:0:A", "Platform", 0, 1.0),
        ("2", "Before the move", 0, 1.0),
        ("Parent2", "Moved away", 9, 5.0),
    ]
    stop_rows = [
        dict(
            stop_id=stop_id,
            stop_name=name,
            pub_date=MONDAY + timedelta(days),
            stop_lat=lat,
            stop_lon=1.0,
        )
        for stop_id, name, days, lat in versions
    ]
    shapes = table(
        spark, "geo_shapes", [{"uuid": "Ab", "wkb_geometry": polygon(box(0, 0, 2, 2))}]
    )
    result_df = stops.region_stops(
        table(spark, "stops", stop_rows), stops.select_shapes(shapes, ["aB"])
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        ("1", "Ab", "Station"),
        ("1:0:A", "Ab", "Platform"),
    ]
    assert sorted(walking.walking_edges(result_df).collect()) == [
        ("1", "1:0:A", 40, 29),
        ("1:0:A", "1", 40, 29),
    ]


def test_timetable_edges_handle_duplicate_and_rescheduled_trips(spark):
    def make_stop_times(trip, days, *stops_and_times):
        day_flags = [day in days for day in range(1, 6)]
        indexed_stops = enumerate(stops_and_times)
        return [
            ("line", trip, 10 * index, stop, time, time, *day_flags)
            for index, (stop, time) in indexed_stops
        ]

    morning = [("A", 100), ("B", 100), ("B", 160), ("C", 130)]
    rows = make_stop_times("first", [1], *morning) + make_stop_times(
        "its copy", [1, 2], *morning
    )
    rows += make_stop_times("first", [1], ("A", 900), ("B", 960))
    schedule = create_literal_df(spark, rows, SCHEDULE_SCHEMA)
    assert sorted(rides.timetable_edges(schedule).collect()) == [
        ("line", 1, "A", "B", 100, 40, "first", 1),
        ("line", 1, "A", "B", 960, 60, "first", 2),
        ("line", 2, "A", "B", 100, 40, "its copy", 1),
    ]


@pytest.fixture(scope="module")
def runs(spark):
    """Build one trip's trajectories on three days: on time with a duplicate event, delayed en route, late start."""

    def make_run_events(day, start_delay, end_delay):
        def timestamp_at(offset_sec):
            return at(f"2024-07-0{day} 11:51") + timedelta(seconds=offset_sec)

        departure = dict(
            bpuic=1, dep_time=timestamp_at(0), dep_actual=timestamp_at(start_delay)
        )
        arrival = dict(
            bpuic=2,
            arr_time=timestamp_at(120),
            arr_actual=timestamp_at(120 + end_delay),
        )
        return [
            event | {"operating_day": date(2024, 7, day), "trip_id": "t"}
            for event in (arrival, departure)
        ]

    events = [
        *make_run_events(1, 10, 20),
        make_run_events(1, 10, 20)[0],
        *make_run_events(2, -300, 301),
        *make_run_events(3, 301, 0),
    ]
    return trajectories.trajectories(table(spark, "stop_events", events))


def test_trajectory_starts_at_first_departure_and_keeps_duplicates(runs):
    start = at("2024-07-01 11:51")
    assert [
        row[2:]
        for row in runs.where(runs.operating_day == MONDAY)
        .orderBy("sequence")
        .collect()
    ] == [
        (1, 1, start, None, None, 0, 10),
        (2, 2, start, 120, 140, None, None),
        (3, 2, start, 120, 140, None, None),
    ]


def test_punctuality_matrix_in_long_and_wide_format(runs):
    matrix = punctuality.planned_actual_matrix(runs)
    wide_df = punctuality.pivot_days(matrix)
    assert wide_df.columns[4:] == ["planned_sec", "2024-07-01", "2024-07-02"]
    assert wide_df.count() == matrix.count() == 6
    assert wide_df.where("sequence = 2 AND evt_type = 'arr'").first()[4:] == (
        120,
        140,
        421,
    )
    unpivoted = punctuality.unpivot_days(wide_df).collect()
    actual_by_day = sorted((row.operating_day.day, row.actual_sec) for row in unpivoted)
    assert actual_by_day == [(1, 10), (1, 140), (1, 140), (2, -300), (2, 421)]

    flags = punctuality.delay_flags(matrix)
    assert punctuality.count_flags(flags).first() == (0, 1, 5)
    assert dict(punctuality.weekday_delay_vectors(flags).collect()) == {
        1: [1, 1, 0, 0, 0, 0, 0],
        2: [2, 15, 0, 0, 0, 0, 0],
    }


def test_recent_delay_features_exclude_current_row_and_handle_extreme_outliers(spark):
    two_centuries_sec = 200 * 365 * 86400
    delays = [400, 0, 30, two_centuries_sec, 0, 0]
    rows = [
        (1, MONDAY, at(f"2024-07-01 1{hour}:00"), "t", delay)
        for hour, delay in enumerate(delays)
    ]
    schema = "bpuic bigint, operating_day date, arr_time timestamp_ntz, trip_id string, arr_delay_sec bigint"
    features_df = recent.with_recent_delays(create_literal_df(spark, rows, schema))
    features = features_df.orderBy("position").select(*recent.RECENT_FEATURES).collect()
    assert features[:3] == [(0, 0, 0, 0, 0), (1, 0, 0, 0, 400), (0.5, 1, 400, 0, 0)]
    assert features[4].prev_delay_sec == two_centuries_sec
    assert features[5].past_std == pytest.approx(two_centuries_sec / 2)


def test_event_sample_is_about_one_percent_of_source_rows(spark, data_dir):
    sample_df = queries.stop_event_sample(spark, data_dir)
    full_df = queries.stop_event_sample(spark, data_dir, share=1.0)
    assert sample_df.count() == pytest.approx(full_df.count() / 100, rel=0.25)
    assert sample_df.exceptAll(full_df).isEmpty()
    month = trunc("operating_day", "month")
    sample_counts = dict(sample_df.groupBy(month).count().collect())
    for month_start, row_count in full_df.groupBy(month).count().collect():
        assert (
            abs(sample_counts.get(month_start, 0) - row_count / 100)
            <= 3 + row_count**0.5 / 2
        )
