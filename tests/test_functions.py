"""Tests for column expressions on edge-case values."""

import math
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import aggregate, col, lit, size

from stopwise.functions import geo, ids, stats, times
from stopwise.functions.times import Period
from stopwise.sources.literal import create_literal_df
from tests.support import at


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of `cases` (of type `data_type`) to its value."""

    def assert_expression(expression, data_type, cases):
        df = create_literal_df(
            spark, [(value,) for value in cases], f"value {data_type}"
        )
        assert [
            row[0] for row in df.select(expression(col("value"))).collect()
        ] == list(cases.values())

    return assert_expression


def test_clock_seconds_allows_times_past_midnight_and_rejects_malformed_input(check):
    valid = {"7:05:09": 25509, "07:05:09": 25509, "25:10:00": 90600, "0:00:00": 0}
    # Synthetic, deliberately malformed time strings.
    malformed = [
        "",
        "7:5:09",
        "07:60:00",
        "07:00:60",
        "107:00:00",
        " 7:05:09",
        "7:05:09\n",
        "７:05:09",
        None,
    ]
    check(times.clock_seconds, "string", valid | dict.fromkeys(malformed))


def test_local_time_follows_daylight_saving(check):
    cases = {
        1672528800: at("2023-01-01 00:20"),
        1711846799: at("2024-03-31 01:59:59"),
        1711846800: at("2024-03-31 03:00"),
        1729989000: at("2024-10-27 02:30"),
        1729992600: at("2024-10-27 02:30"),
        None: None,
    }
    check(times.local_time, "bigint", cases)


def test_wall_clock_arithmetic_ignores_session_time_zone_dst_gap(check):
    time_in_dst_gap = at("2024-03-10 02:40:07")
    midnight = times.timestamp_ntz_literal(date(2024, 3, 10))
    check(
        lambda time: times.floor_time(time, 1800),
        "timestamp_ntz",
        {time_in_dst_gap: at("2024-03-10 02:30")},
    )
    check(
        lambda time: times.seconds_between(midnight, time),
        "timestamp_ntz",
        {time_in_dst_gap: 9607},
    )
    check(times.clock_text, "timestamp_ntz", {time_in_dst_gap: "02:40:07", None: None})


def test_weekdays_start_on_monday(check):
    check(times.iso_weekday, "date", {date(2024, 7, 1): 1, date(2024, 7, 7): 7})


def test_period_bounds_are_inclusive_in_local_time(check):
    assert Period.of(2024, 2).last == date(2024, 2, 29)
    assert Period.of(2024, 12).last == date(2024, 12, 31)
    year_start = 1704063600
    next_year_start = 1735686000
    cases = {
        year_start - 1: False,
        year_start: True,
        next_year_start - 1: True,
        next_year_start: False,
    }
    check(Period.of(2024).holds_instant, "bigint", cases)


def test_stop_ids_are_normalized_to_station_ids(check):
    cases = {
        "Parent12": "12",
        "12:0:B": "12",
        "ParentParent1": "Parent1",
        "parent1": "parent1",
        "--": "--",
    }
    check(ids.station_of, "string", cases)


def test_station_number_parses_only_canonical_integer_strings(check):
    invalid = ["012", "+12", " 12", "12.0", "12:0", "9" * 30, None]
    check(ids.station_number, "string", {"12": 12, "-3": -3} | dict.fromkeys(invalid))


def test_invalid_and_composite_ids(check):
    invalid = ["Parent123", "a:b:c", "---", " x1 "]
    check(
        ids.is_invalid_id,
        "string",
        dict.fromkeys(invalid, True) | {"123": False, "123:0": False},
    )
    non_composite = ["Parent", "Parentx", "12:0:G", "12:", "12", "12:0\n"]
    check(
        ids.is_composite_id,
        "string",
        {"Parent1aF": True, "12:0:B": True} | dict.fromkeys(non_composite, False),
    )


def test_great_circle_distance(check):
    def distance_from_origin(lon):
        return geo.great_circle_m(lit(0.0), lit(0.0), lit(0.0), lon)

    half_circumference = math.pi * geo.EARTH_RADIUS_M
    cases = {
        0.0: 0,
        1.0: pytest.approx(half_circumference / 180),
        180.0: pytest.approx(half_circumference),
        None: None,
    }
    check(distance_from_origin, "double", cases)


def test_normal_cdf_is_accurate_to_double_precision(check):
    z_scores = [step / 8 for step in range(-80, 81)]
    cases = {
        z: pytest.approx(math.erfc(-z / math.sqrt(2)) / 2, abs=1e-14) for z in z_scores
    }
    check(stats.normal_cdf, "double", cases | {-40.0: 0.0, 40.0: 1.0, 1e9: 1.0})


def test_std_from_sums_is_numerically_stable(check):
    def stddev(values):
        def sum_terms(term):
            return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + term(x))

        return stats.std_from_sums(
            size(values), sum_terms(lambda v: v), sum_terms(lambda v: v * v)
        )

    close_values = (10**8, 10**8 + 1, 10**8 + 3)
    cases = {
        (): 0,
        (5,): 0,
        (10**8 + 1,) * 3: 0,
        close_values: pytest.approx(statistics.stdev(close_values)),
    }
    check(stddev, "array<bigint>", cases)


def test_bands_include_their_upper_bound(check):
    cases = {-1.0: "low", 5.0: "low", 5.1: "mid", 10.1: "high", None: None}
    check(
        lambda value: stats.band_label(value, {"low": 5, "mid": 10}, "high"),
        "double",
        cases,
    )


def test_stable_uniform_is_uniform_and_independent_of_partitioning(spark):
    def sample_ids(num_partitions):
        df = spark.range(20_000).repartition(num_partitions)
        return {
            row.id for row in df.where(stats.stable_uniform(["id"], 42) < 0.2).collect()
        }

    assert sample_ids(1) == sample_ids(5)
    assert len(sample_ids(1)) == pytest.approx(4000, abs=200)
