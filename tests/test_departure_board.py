"""Tests for the bucketed departure tables: file layout, query plans and lookup results."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from stopwise.functions.times import WEEKDAY_NAMES
from stopwise.network.departure_board import DepartureBoard, departures
from stopwise.session import with_settings
from stopwise.sources.catalog import Warehouse
from stopwise.sources.literal import create_literal_df
from tests.support import (
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    collect_rows,
)

CALLS_SCHEMA = "trip_id string, stop_sequence int, stop_id string, departure_sec int"
REQUESTS_SCHEMA = (
    "request_id bigint, origin_stop_id string, dow int, depart_sec int, arrive_sec int"
)
NUM_STOPS = 40


def with_weekday_service(stop_times):
    return stop_times.withColumns(
        {name: lit(day < 5) for day, name in enumerate(WEEKDAY_NAMES)}
    )


def count_shuffles(df) -> int:
    return len(re.findall(r"\(\d+\) Exchange", get_physical_plan(df)))


@pytest.fixture(scope="module")
def warehouse(spark):
    """Store a 40-stop line with a trip every ten minutes, in a session with auto-broadcast disabled."""
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stop_times = [
        (f"t{n}", stop, str(stop), 600 * n + 60 * stop)
        for n in range(30)
        for stop in range(NUM_STOPS)
    ]
    walking_pairs = [(str(stop), str(stop + 1), 100.1) for stop in range(NUM_STOPS)]
    board_warehouse = Warehouse(session, "board_test")
    for _ in range(2):
        DepartureBoard(board_warehouse).store(
            with_weekday_service(create_literal_df(session, stop_times, CALLS_SCHEMA)),
            create_literal_df(
                session,
                walking_pairs,
                "stop_id_a string, stop_id_b string, distance_m double",
            ),
            buckets=4,
        )
    return board_warehouse


def test_departures_require_time_and_next_stop_and_are_deduplicated(spark):
    stop_times = [
        ("b", 1, "A", 10),
        ("b", 4, "C", None),
        ("b", 4, "B", 20),
        ("b", 9, "D", 30),
    ]
    stop_times += [("a", 7, "A", 10), ("a", 8, "B", 99), ("one stop", 1, "A", 10)]
    actual = departures(
        with_weekday_service(create_literal_df(spark, stop_times, CALLS_SCHEMA))
    ).collect()
    expected_daily = [("A", 10, "B", "a"), ("B", 20, "D", "b")]
    assert sorted(actual) == [
        (dow, *departure) for dow in range(1, 6) for departure in expected_daily
    ]


def test_writes_one_file_per_partition_and_bucket_and_lookup_reads_one_file(warehouse):
    files = warehouse.table("departures").inputFiles()
    assert Counter(re.search(r"dow=(\d)", file)[1] for file in files) == dict.fromkeys(
        "12345", 4
    )
    lookup_df = DepartureBoard(warehouse).at("7", 2)
    plan = get_physical_plan(lookup_df.groupBy("stop_id").count())
    assert (
        re.search(r"PartitionFilters: .*dow#\d+ = 2", plan)
        and "SelectedBucketsCount: 1 out of 4" in plan
    )
    assert [row.departure_sec for row in lookup_df.collect()] == list(
        range(420, 18_000, 600)
    )


def test_bucketed_tables_join_without_shuffle(spark, warehouse):
    bucketed = [warehouse.table(name) for name in ("departures", "walking_pairs")]
    unbucketed = [spark.createDataFrame(table.toArrow()) for table in bucketed]
    bucketed_join, shuffled_join = (
        left.join(right, expr("stop_id = stop_id_a"))
        for left, right in (bucketed, unbucketed)
    )
    assert (
        "SortMergeJoin" in get_physical_plan(bucketed_join)
        and count_shuffles(bucketed_join) == 0
    )
    assert_same_rows(bucketed_join, collect_rows(shuffled_join))


def test_weekday_join_uses_dynamic_partition_pruning(spark, warehouse):
    holidays = (
        spark.range(1, 8)
        .selectExpr("INT(id) AS dow", "STRING(id * 7) AS name")
        .where("name = '14'")
    )
    joined_df = spark.table(f"{warehouse.schema}.departures").join(holidays, "dow")
    assert "dynamicpruningexpression(dow" in get_physical_plan(joined_df)


def test_only_requests_are_shuffled_and_window_bounds_are_inclusive(warehouse):
    requests = [
        (stop, str(stop), 3, 60 * stop + 539, 60 * stop + 1200)
        for stop in range(NUM_STOPS - 2)
    ]
    requests += [
        (90, "5", 3, 840, 960),
        (91, "5", 6, 0, 9000),
        (92, "nowhere", 3, 0, 9000),
    ]
    result_df = DepartureBoard(warehouse).in_reach(
        create_literal_df(warehouse.spark, requests, REQUESTS_SCHEMA)
    )
    assert count_shuffles(result_df) == 1 and re.search(
        r"PartitionFilters: .*dow#\d+ IN \([36],[36]\)", get_physical_plan(result_df)
    )
    expected = {(90, "5", 900, "6", "t1", 0)}
    for stop in range(NUM_STOPS - 2):
        expected |= {
            (stop, str(stop), 600 * n + 60 * stop, str(stop + 1), f"t{n}", 0)
            for n in (1, 2)
        }
        expected.add((stop, str(stop + 1), 660 + 60 * stop, str(stop + 2), "t1", 121))
    assert sorted(result_df.collect()) == sorted(expected)


def test_skewed_requests_are_spread_across_partitions(warehouse):
    requests = [
        (request_id, str(NUM_STOPS - 2), 1, 3600, 7199) for request_id in range(500)
    ]
    result_df = DepartureBoard(warehouse).in_reach(
        create_literal_df(warehouse.spark, requests, REQUESTS_SCHEMA)
    )
    assert result_df.count() == result_df.distinct().count() == 500 * 6
    assert largest_task_share(result_df) < 0.6
