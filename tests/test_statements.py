"""Test job output against the equivalent SQL statements run in DuckDB."""

import inspect

import pytest

from stopwise.jobs import JOBS
from stopwise.plans.region import Region
from stopwise.statements import names
from tests.support import assert_same_rows

STATEMENT_BY_JOB = {name: name for name in JOBS if name in names()} | {
    "region_preprocessing_run": "prepared_stage_counts",
    "network_warehouse_build": "network_warehouse_counts",
    "current_stops_upsert": "current_stops",
    "hourly_weather_stream": "live_hourly_weather",
    "co2_half_hour_stream": "live_co2_half_hours",
    "stop_day_delay_stream": "live_stop_day_delays",
    "live_trip_status_stream": "live_trip_status",
    "arrival_weather_stream": "live_arrival_weather",
    "timely_arrival_weather_stream": "arrivals_with_weather",
    "departure_board_store": "departures_in_reach",
}

SINGLE_WEEK_JOBS = {
    "week_region_stops",
    "walking_pairs",
    "week_stop_times",
    "stop_realtime_index",
    "region_coverage",
    "window_timetable",
    "transfer_waits",
}
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def test_risk_by_rain_matches_reference_sql(spark, data_dir, database, shared_output):
    risk_df = Region(spark, data_dir, output_dir=shared_output).risk_by_rain
    assert_same_rows(risk_df, database.result("stop_risk_by_rain"))
