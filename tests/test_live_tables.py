"""Tests that live tables give the same result regardless of batching, late data, duplicates or restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from stopwise.network.current_stops import CurrentStops
from stopwise.sources.stages import StageStore
from stopwise.sources.upsert import UpsertTable
from stopwise.streaming import feeds, queries
from stopwise.streaming.runner import LiveTable
from tests.support import DuckDBDatabase, assert_same_rows, at, table

STREAMS = [
    (queries.hourly_weather_stream, feeds.HOURLY_WEATHER),
    (queries.co2_half_hour_stream, feeds.CO2_HALF_HOURS),
    (queries.stop_day_delay_stream, feeds.STOP_DAY_DELAYS),
    (queries.live_trip_status_stream, feeds.TRIP_STATUS),
]


@pytest.fixture
def deliver(tiny_data_dir, tmp_path):
    """Return a helper that writes a file of sampled rows to a feed's input directory.

    Rows are sampled with replacement, so the files include late and duplicate records.
    """
    rng = random.Random(8)

    def write_input_file(source, num_rows):
        source_table = pq.read_table(f"{tiny_data_dir}/{source}.parquet")
        input_dir = tmp_path / f"{source}.parquet"
        input_dir.mkdir(exist_ok=True)
        sample = source_table.take(
            rng.choices(range(len(source_table) // 8), k=num_rows or 1)
        )[:num_rows]
        pq.write_table(sample, input_dir / f"{rng.random()}.parquet")

    return write_input_file


@pytest.mark.parametrize(
    ("query", "feed"), STREAMS, ids=[feed.name for _, feed in STREAMS]
)
def test_result_is_independent_of_batching_and_restarts(
    spark, tmp_path, deliver, query, feed
):
    options = {"output_dir": str(tmp_path / "live"), "files_per_batch": 1}
    for batch_sizes in ([0, 150], [150, 3]):
        for num_rows in batch_sizes:
            deliver(feed.source, num_rows)
        assert_same_rows(
            query(spark, str(tmp_path), **options),
            DuckDBDatabase(tmp_path).result(feed.name),
        )


def test_replaying_merged_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, deliver, monkeypatch
):
    def run_stream():
        return queries.co2_half_hour_stream(
            spark, str(tmp_path), output_dir=str(tmp_path / "live")
        )

    def apply_and_crash(live_table, *args, original_apply_batch=LiveTable.apply_batch):
        original_apply_batch(live_table, *args)
        raise OSError("stopped before the commit")

    deliver("co2_readings", 100)
    run_stream()
    deliver("co2_readings", 100)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "apply_batch", apply_and_crash)
        run_stream()
    assert_same_rows(
        run_stream(), DuckDBDatabase(tmp_path).result(feeds.CO2_HALF_HOURS.name)
    )


def test_batch_rewrites_only_affected_daily_partitions(spark, tmp_path):
    def ingest(readings, period="day"):
        sensor = {"location_name": "A", "sensor_unit_id": "1"}
        rows = [
            sensor | {"measured_at": at(f"2017-10-{day} 08:00"), "co2": co2}
            for day, co2 in readings
        ]
        table(spark, "co2_readings", rows).write.mode("append").parquet(
            f"{tmp_path}/co2_readings.parquet"
        )
        live_df = queries.co2_half_hour_stream(
            spark, str(tmp_path), output_dir=str(output_dir), period=period
        )
        return {row.slot.day: row.co2 for row in live_df.collect()}

    output_dir = tmp_path / "live"
    assert ingest([(10, 400.0), (11, 400.0)]) == {10: 400, 11: 400}
    original_files = list(
        (output_dir / feeds.CO2_HALF_HOURS.name / "part=2017-10-10").iterdir()
    )
    assert ingest([(11, 600.0)]) == {10: 400, 11: 500}
    assert original_files and all(file.exists() for file in original_files)
    with pytest.raises(ValueError, match="partitioned by day"):
        ingest([(11, 600.0)], period="week")


def test_handles_out_of_order_and_duplicate_publications(spark, tmp_path):
    old_date, middle_date, new_date = (date(year, 1, 1) for year in (2023, 2024, 2025))
    publications = [
        (old_date, "1", "Old name"),
        (new_date, "1", None),
        (new_date, "1", None),
    ]
    publications += [(old_date, "2", "Gone"), (middle_date, "2", "Going")]
    rows = [
        dict(pub_date=pub_date, stop_id=stop_id, stop_name=name)
        for pub_date, stop_id, name in publications
    ]
    stops = table(spark, "stops", rows)

    current = CurrentStops(StageStore(spark, str(tmp_path)))
    assert current.read().count() == 0
    for pub_date in (new_date, old_date, new_date):
        current.apply(stops, pub_date)
    resumed = CurrentStops(StageStore(spark, str(tmp_path)))
    assert resumed.applied() == [old_date, new_date]
    resumed.catch_up(stops)
    assert sorted(
        resumed.read().drop("stop_lat", "stop_lon", "parent_station").collect()
    ) == [
        ("1", None, old_date, new_date, True),
        ("2", "Going", old_date, middle_date, False),
    ]


def test_partitions_lost_in_interrupted_write_are_restored_before_next_batch(
    spark, tmp_path
):
    store = StageStore(spark, str(tmp_path))
    upsert_table = UpsertTable(
        store, "numbers", spark.range(1).schema, partition=col("id") > 2
    )
    upsert_table.merge("first", spark.range(5), lambda df: df.distinct())
    with pytest.raises(OSError), store.writing("numbers") as path:
        spark.range(0).write.mode("overwrite").parquet(f"{path}/part=false")
        raise OSError("stopped between emptying a partition and filling it")
    upsert_table.merge("second", spark.range(4, 7), lambda df: df.distinct())
    assert sorted(row.id for row in upsert_table.read().collect()) == list(range(7))
