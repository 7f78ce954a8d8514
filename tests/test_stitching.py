"""Test through-trip stitching against greedy matching over all pairs of trip segments."""

import random
import shutil
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, explode, format_string, lit, lpad

from stopwise.functions.times import WEEKDAY_NAMES
from stopwise.network import queries
from stopwise.network.stitching import (
    ThroughTrips,
    stitch_stop_times,
    as_single_segment_trips,
)
from stopwise.operators.chains import rank_chains
from stopwise.sources.literal import create_literal_df
from stopwise.sources.stages import StageStore
from tests import exhaustive
from tests.support import (
    assert_same_rows,
    collect_rows,
    capture_shuffle_row_counts,
    table,
)

DAY = date(2024, 7, 3)


def make_stop_times(trip_id: str, visits: list[tuple]) -> list[dict]:
    """Build `stop_times` rows from (stop_id, arrival_sec, departure_sec) tuples."""

    def format_time(seconds: int) -> str:
        return f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"

    return [
        {
            "pub_date": DAY,
            "trip_id": trip_id,
            "stop_sequence": 3 + 2 * index,
            "stop_id": stop_id,
        }
        | {
            "arrival_time": format_time(arrival_sec),
            "departure_time": format_time(departure_sec),
        }
        for index, (stop_id, arrival_sec, departure_sec) in enumerate(visits)
    ]


def trip(trip_id: str, direction_id: int | None = None) -> dict:
    return dict(
        pub_date=DAY,
        trip_id=trip_id,
        route_id="line",
        service_id="daily",
        direction_id=direction_id,
    )


def test_chains_are_ranked_by_pointer_jumping(spark):
    order = random.Random(1).sample(range(300), 300)
    links = [
        (order[0], None, 1),
        *((item, predecessor, 1) for predecessor, item in pairwise(order)),
        (999, None, 7),
    ]
    schema = "item bigint, predecessor bigint, length int"
    ranked = rank_chains(create_literal_df(spark, links, schema), ["length"]).collect()
    assert set(ranked) == {
        (999, 999, 7),
        *((item, order[0], n) for n, item in enumerate(order, start=1)),
    }
    with pytest.raises(ValueError, match="3 items belong to no chain"):
        rank_chains(
            create_literal_df(
                spark, [(1, 2, 1), (2, 1, 1), (3, 77, 1), (4, None, 1)], schema
            ),
            ["length"],
        )


def test_reconstructs_randomly_split_and_renamed_trips_sharing_one_hub(spark):
    rng, expected, segments = random.Random(2), [], []
    for trip_index in range(40):
        stops = rng.sample(["hub", *(f"stop {n}" for n in range(9))], 10)
        visits = [
            (stop, 5000 * trip_index + 99 * n, 5000 * trip_index + 99 * n + 20)
            for n, stop in enumerate(stops)
        ]
        splits = sorted({0, stops.index("hub"), *rng.sample(range(10), 4), 9})
        expected.append(
            [tuple(row.values())[3:] for row in make_stop_times("", visits)]
        )
        segments += [
            make_stop_times(str(rng.random()), visits[first : last + 1])
            for first, last in pairwise(splits)
        ]
    stop_times_df = table(
        spark, "stop_times", [row for segment in segments for row in segment]
    )
    trips_df = table(
        spark, "trips", [trip(segment[0]["trip_id"]) for segment in segments]
    )
    stitched_df = stitch_stop_times(stop_times_df, trips_df)
    actual = [
        [(row["stop_id"], row["arrival_time"], row["departure_time"]) for row in rows]
        for rows in exhaustive.grouped(
            collect_rows(stitched_df.orderBy("stop_sequence")), "trip_id"
        ).values()
    ]
    assert sorted(actual) == sorted(expected)


def test_ambiguous_endpoints_resolve_like_greedy_all_pairs_matching(spark):
    rng, stop_times, trips = random.Random(3), [], []
    for number in range(260):
        start = 900 + 30 * rng.randrange(30)
        end = start + rng.choice([-60, 0, 0, 1, 30, 90, 300])
        stops = rng.choices(["1", "1:0:A", "2"], k=2)
        stop_times += make_stop_times(
            f"é{number}", [(stops[0], start, start), (stops[1], end, end)]
        )
        trips.append(trip(f"é{number}", rng.choice([None, None, 0])))
    stop_times[0]["arrival_time"], stop_times[3]["stop_id"] = "soon", None
    stop_times_df = table(spark, "stop_times", stop_times * 2)
    trip_rows = trips[:-1] * 2
    actual_df = ThroughTrips(
        as_single_segment_trips(stop_times_df), table(spark, "trips", trip_rows)
    ).pieces()
    expected = exhaustive.through_trips(stop_times, trip_rows)
    assert max(row["position"] for row in expected) > 4
    assert_same_rows(actual_df, expected)


def test_many_simultaneous_trips_are_matched_in_order_without_cross_join(spark):
    count = 30_000
    segments_df = (
        spark.range(2 * count)
        .select(lit(DAY), lpad("id", 6, "0"))
        .toDF("pub_date", "trip_id")
    )
    stop_index = col("stop_sequence") + (col("trip_id").cast("int") >= count).cast(
        "int"
    )
    stop_time = format_string("8:0%d:00", stop_index)
    stop_times_df = segments_df.withColumn(
        "stop_sequence", explode(lit([0, 1]))
    ).withColumns(
        {
            "stop_id": stop_index.cast("string"),
            "arrival_time": stop_time,
            "departure_time": stop_time,
        }
    )
    trips_df = segments_df.withColumns(
        dict.fromkeys(["route_id", "service_id", "direction_id"], lit(0))
    )
    successors_df = (
        ThroughTrips(as_single_segment_trips(stop_times_df), trips_df)
        .pieces()
        .where("position = 2")
    )
    assert (
        successors_df.where(f"INT(trip_id) = INT(head_trip_id) + {count}").count()
        == count
    )


def test_stop_time_rows_are_shuffled_only_once(spark, tmp_path):
    visits = [(f"stop {n}", 100 * n, 100 * n) for n in range(41)]
    stop_times = [
        row
        for n in range(4)
        for row in make_stop_times(str(n), visits[10 * n : 10 * n + 11])
    ]
    stop_times_df = table(spark, "stop_times", stop_times)
    trips_df = table(spark, "trips", map(trip, "0123"))
    store = StageStore(spark, str(tmp_path))
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        ThroughTrips(as_single_segment_trips(stop_times_df), trips_df).write(store)
    assert [count for count in shuffle_row_counts if count > 20] == [len(stop_times)]
    stored_rows = store.read("through_trip_calls")["stop_sequence", "stop_id"].collect()
    assert stored_rows == [(n + 1, f"stop {n}") for n in range(41)]


def test_empty_timetable_returns_no_rows(spark):
    assert (
        stitch_stop_times(
            table(spark, "stop_times", []), table(spark, "trips", [])
        ).count()
        == 0
    )


def test_through_trips_job_matches_reference_and_writes_stop_times(
    spark, data_dir, database, tmp_path
):
    actual = collect_rows(
        queries.through_trips(spark, data_dir, output_dir=str(tmp_path))
    )
    assert_same_rows(
        actual,
        exhaustive.through_trips(
            *map(database.query, ["FROM stop_times", "FROM trips"])
        ),
    )
    first_stops_df = (
        StageStore(spark, str(tmp_path))
        .read("through_trip_calls")
        .where("stop_sequence = 1")
    )
    assert first_stops_df.count() == sum(row["position"] == 1 for row in actual)


def test_timetable_edges_continue_across_trip_id_change(spark, tiny_data_dir, tmp_path):
    a, b, c = (
        row.stop_id
        for row in queries.region_stops(spark, tiny_data_dir).orderBy("stop_id").take(3)
    )
    stop_times = make_stop_times("first", [(a, 30_000, 30_000), (b, 30_100, 30_100)])
    stop_times += make_stop_times("second", [(b, 30_160, 30_160), (c, 30_300, 30_300)])
    service = {"pub_date": DAY, "service_id": "daily", "monday": True}
    rows_by_table = {"stop_times": stop_times, "trips": [trip("first"), trip("second")]}
    rows_by_table["service_calendar"] = [dict.fromkeys(WEEKDAY_NAMES, False) | service]
    for name, rows in rows_by_table.items():
        table(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    for name in ("stops", "geo_shapes"):
        shutil.copy(f"{tiny_data_dir}/{name}.parquet", tmp_path)
    edges_df = queries.timetable_edges(spark, str(tmp_path), through_trips=True)
    assert set(edges_df["from_stop", "to_stop", "trip_id"].collect()) == {
        (a, b, "first"),
        (b, c, "first"),
    }
