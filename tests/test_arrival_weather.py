"""Tests for joining out-of-sync arrival and weather streams with late, duplicate and revised rows and restarts."""

from datetime import timedelta
from uuid import uuid4
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stopwise.functions.times import HOUR, LOCAL_ZONE
from stopwise.session import with_settings
from stopwise.sources.literal import create_literal_df
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import Tables
from stopwise.streaming.arrival_weather import (
    ArrivalWeatherTable,
    WatermarkedMatchTable,
    get_state_metrics,
)
from tests.support import at, capture_shuffle_row_counts, table


def arrival(time: str, station: int = 1) -> dict:
    planned = at(f"2024-{time}")
    times = {"arr_time": planned, "arr_actual": planned + timedelta(seconds=30)}
    return {"operating_day": planned.date(), "trip_id": time, "bpuic": station, **times}


def make_observation(
    time: str, temp: int | None, site: str = "A", fold: int = 0
) -> dict:
    epoch_sec = (
        at(f"2024-{time}").replace(tzinfo=ZoneInfo(LOCAL_ZONE), fold=fold).timestamp()
    )
    return {
        "site": site,
        "observations": [{"valid_time_gmt": int(epoch_sec), "temp": temp}],
    }


@pytest.fixture
def feeds(spark, tmp_path):
    """Return the constructor arguments shared by both table classes. Station 1 maps to sites A and B."""
    session = with_settings(spark, {"spark.sql.shuffle.partitions": "2"})
    sites = create_literal_df(
        session, [(1, "A"), (1, "B")], "bpuic bigint, site string"
    )
    return (
        sites,
        Tables(session, str(tmp_path)),
        StageStore(session, str(tmp_path / "live")),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    def write_batch(arrivals: list[dict], downloads: list[dict]) -> None:
        for name, rows in {
            "stop_events": arrivals,
            "weather_history": downloads,
        }.items():
            source_dir = tmp_path / f"{name}.parquet"
            source_dir.mkdir(exist_ok=True)
            pq.write_table(
                table(spark, name, rows).toArrow(), source_dir / f"{uuid4()}.parquet"
            )

    return write_batch


def met(matched_df) -> dict:
    rows = matched_df.collect()
    assert len({row.trip_id for row in rows}) == len(rows) and {
        row.delay_sec for row in rows
    } == {30}
    return {row.trip_id: (row.observations, row.avg_temp) for row in rows}


def test_table_processes_rows_exactly_once_and_reports_late_rows(
    feeds, deliver, monkeypatch
):
    def apply_and_crash(
        live_table, *batch, apply_batch=ArrivalWeatherTable.apply_batch
    ):
        apply_batch(live_table, *batch)
        raise OSError("stopped before the commit")

    # July 8 is a Monday, so the lookback window of its first hour extends into the previous week.
    arrivals = [
        arrival("07-08 00:20"),
        arrival("10-27 02:40"),
        arrival("10-27 09:00", station=2),
    ]
    dst_overlap_weather = [
        make_observation("10-27 02:30", 5, fold=fold) for fold in (0, 1)
    ]
    deliver(
        arrivals,
        [
            *dst_overlap_weather,
            make_observation("07-08 00:20", 10),
            make_observation("07-07 23:20", 99),
        ],
    )
    expected = {"07-08 00:20": (1, 10), "10-27 02:40": (2, 5), "10-27 09:00": (0, None)}
    assert met(ArrivalWeatherTable(*feeds, HOUR).catch_up()) == expected

    duplicate = make_observation("07-08 00:20", 10)
    revised = make_observation("07-08 00:20", 20)
    other_sites = [
        make_observation("07-07 23:20:01", None, "B"),
        make_observation("10-27 02:00", 99, "C"),
    ]
    deliver(
        [arrivals[0], arrival("07-07 23:30"), arrival("10-27 08:00")],
        [duplicate, revised, *other_sites],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ArrivalWeatherTable, "apply_batch", apply_and_crash)
        ArrivalWeatherTable(*feeds, HOUR).catch_up()
    restarted_table = ArrivalWeatherTable(*feeds, HOUR)
    expected |= {
        "07-08 00:20": (3, 15),
        "07-07 23:30": (2, 99),
        "10-27 08:00": (0, None),
    }
    assert met(restarted_table.catch_up()) == expected
    counts_by_feed = {
        row.feed: (row.n_rows, row.late_rows)
        for row in restarted_table.lateness().collect()
    }
    assert counts_by_feed == {"stop_events": (6, 2), "weather_history": (8, 3)}


def test_arrivals_are_shuffled_at_most_three_times_regardless_of_site_count(
    spark, feeds, deliver
):
    times = [f"07-08 08:{minute:02}" for minute in range(40)]
    weather = [
        make_observation("07-08 08:00", 10),
        make_observation("07-08 08:00", 20, "B"),
    ]
    deliver([arrival(time) for time in times], weather)
    with capture_shuffle_row_counts(spark) as row_counts:
        assert met(ArrivalWeatherTable(*feeds).catch_up()) == dict.fromkeys(
            times, (2, 15)
        )
    assert (
        max(row_counts) <= len(times) + len(weather)
        and sum(count >= len(times) for count in row_counts) <= 3
    )


def test_stateful_join_survives_restarts_drops_late_rows_and_evicts_old_state(
    feeds, deliver
):
    def process_batch(
        arrivals: list[dict], downloads: list[dict]
    ) -> tuple[dict, int, int]:
        deliver(arrivals, downloads)
        match_table = WatermarkedMatchTable(*feeds, allowed_lateness_sec=2 * HOUR)
        query = match_table.start()
        query.awaitTermination()
        _, dropped_rows, state_rows = zip(*get_state_metrics(query), strict=True)
        return met(match_table.read()), sum(dropped_rows), state_rows[-1]

    morning = [arrival("07-08 08:10"), arrival("07-08 09:00")]
    actual, dropped_rows, _ = process_batch(
        morning,
        [make_observation("07-08 08:00", 10), make_observation("07-08 09:30", 30)],
    )
    assert (actual, dropped_rows) == ({"07-08 08:10": (1, 10)}, 0)

    within_watermark = [
        make_observation("07-08 08:00", 10),
        make_observation("07-08 08:05", 20, "B"),
    ]
    actual, dropped_rows, initial_state_rows = process_batch(
        [morning[0], arrival("07-08 10:29:59")], within_watermark
    )
    expected = {
        "07-08 08:10": (2, 15),
        "07-08 09:00": (1, 20),
        "07-08 10:29:59": (1, 30),
    }
    assert (actual, dropped_rows) == (expected, 0)

    actual, _, final_state_rows = process_batch(
        [arrival("07-09 12:00")], [make_observation("07-09 12:00", 5)]
    )
    expected["07-09 12:00"] = (1, 5)
    # Deduplication state holds the two latest rows; join state holds the observation and one arrival per site.
    assert actual == expected and final_state_rows == 2 + 3 < initial_state_rows
    assert process_batch(
        [arrival("07-08 08:20")], [make_observation("07-08 08:01", 99)]
    ) == (expected, 2, final_state_rows)


def test_backfill_matches_all_history_without_loading_it_into_state(feeds, deliver):
    def run_query() -> tuple[dict, int, int]:
        match_table = WatermarkedMatchTable(*feeds, allowed_lateness_sec=2 * HOUR)
        query = match_table.start()
        query.awaitTermination()
        _, dropped_rows, state_rows = zip(*get_state_metrics(query), strict=True)
        return met(match_table.read()), sum(dropped_rows), max(state_rows)

    days = [f"07-{day:02}" for day in range(1, 21)]
    arrival_times = [
        *(f"{day} 00:10" for day in days[1:]),
        "07-20 09:59",
        "07-20 10:00",
        "07-20 12:00",
    ]
    weather_times = [
        *(f"{day} 23:50" for day in days[:-1]),
        "07-20 09:30",
        "07-20 12:00",
    ]
    deliver(
        2 * [arrival(time) for time in arrival_times],
        2 * [make_observation(time, 10) for time in weather_times],
    )
    expected = dict.fromkeys(arrival_times, (1, 10))
    actual, dropped_rows, peak_state_rows = run_query()
    assert (actual, dropped_rows) == (expected, 0) and peak_state_rows < len(days)

    deliver(
        [arrival("07-02 00:20")],
        [make_observation("07-01 23:55", 99), make_observation("07-20 11:30", 20)],
    )
    assert run_query()[:2] == (expected | {"07-20 12:00": (2, 15)}, 2)
