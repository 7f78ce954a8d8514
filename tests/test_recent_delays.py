"""Tests for lag features derived from a stop's previous arrivals."""

from datetime import date

from stopwise.delays.recent import with_recent_delays
from stopwise.sources.literal import create_literal_df
from tests.support import at


def test_lag_features_exclude_same_arrival_rows_from_other_sites(spark):
    rows = [
        (1, date(2024, 3, 4), at(f"2024-03-04 {time}"), "trip", delay, site)
        for time, delay in (("08:00", 400), ("09:00", 10), ("09:00", 20))
        for site in "AB"
    ]
    arrival_schema = "bpuic long, operating_day date, arr_time timestamp_ntz, trip_id string, arr_delay_sec long"
    features_df = with_recent_delays(
        create_literal_df(spark, rows, f"{arrival_schema}, site string")
    )
    assert sorted(
        features_df["position", "prev_delay_sec", "past_late_rate"].collect()
    ) == [
        (1, 0, 0.0),
        (2, 0, 0.0),
        (3, 400, 1.0),
        (4, 400, 1.0),
        (5, 10, 0.5),
        (6, 10, 0.5),
    ]


def test_input_delays_are_evaluated_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    rows = [
        (1, date(2024, 3, 4), at("2024-03-04 08:00"), "trip", delay, "A")
        for delay in range(3)
    ]
    arrival_schema = "bpuic long, operating_day date, arr_time timestamp_ntz, trip_id string, arr_delay_sec long"
    delays = create_literal_df(spark, rows, f"{arrival_schema}, site string")
    assert (
        len(with_recent_delays(delays.mapInArrow(count_rows, delays.schema)).collect())
        == row_counter.value
        == 3
    )
