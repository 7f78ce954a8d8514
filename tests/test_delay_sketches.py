"""Tests for approximate quantiles from stored KLL sketches, compared with exact delay ranks."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr, length, lit

from stopwise.delays.queries import period_delay_quantiles
from stopwise.delays.sketches import CLASS_QUANTILES, KLL_SKETCH_SIZE, DelaySketches
from stopwise.functions.times import Period, add_seconds, timestamp_ntz_literal
from stopwise.sources.stages import StageStore
from tests.support import at, collect_rows, table


def assert_within_rank_error(row: dict, delays) -> None:
    sorted_delays, n = np.sort(delays), len(delays)
    assert row["n_rows"] == n and row["q33_sec"] <= row["q66_sec"]
    for name, quantile in CLASS_QUANTILES.items():
        min_rank = sorted_delays.searchsorted(row[name]) + 1
        max_rank = sorted_delays.searchsorted(row[name], side="right")
        assert (
            min_rank <= max_rank
            and min_rank - (0.001 * n + 1) <= quantile * n <= max_rank + 0.001 * n + 1
        )


def arrivals(spark, *delays: tuple):
    """Create stop events from (day in July, station, delay in seconds) tuples."""
    planned = at("2024-07-01 12:00")
    rows = [
        {"operating_day": date(2024, 7, day), "bpuic": station, "arr_time": planned}
        | {"arr_actual": None if delay is None else planned + timedelta(seconds=delay)}
        for day, station, delay in delays
    ]
    return table(spark, "stop_events", rows)


def test_quantiles_are_within_rank_error_for_every_scope_and_period(
    spark, data_dir, database
):
    delays = defaultdict(list)
    for event in database.result("event_delays"):
        if (
            None not in (event["bpuic"], event["arr_delay_sec"])
            and 0 <= event["arr_delay_sec"] <= 3600
        ):
            month = event["operating_day"].isoformat()[:7]
            for scope in (str(event["bpuic"]), "network"):
                for period in (month, month[:4], "all"):
                    delays[scope, period].append(event["arr_delay_sec"])
    rows = collect_rows(period_delay_quantiles(spark, data_dir))
    assert sorted((row["scope"], row["period"]) for row in rows) == sorted(delays)
    for row in rows:
        assert_within_rank_error(row, delays[row["scope"], row["period"]])


def test_high_volume_sketches_stay_small_and_accurate_when_written_out_of_order(
    spark, tmp_path
):
    ids = np.arange(2_000_000)
    planned = timestamp_ntz_literal(date(2024, 7, 1))
    events = spark.range(len(ids)).select(
        date_add(lit(date(2024, 7, 1)), expr("INT(id % 4)")).alias("operating_day"),
        lit(1).cast("bigint").alias("bpuic"),
        planned.alias("arr_time"),
        add_seconds(planned, expr("id * 7919 % 2999 + id % 4 * 200")).alias(
            "arr_actual"
        ),
    )
    sketches = DelaySketches(StageStore(spark, str(tmp_path)))
    for first_day, last_day in [(4, 4), (1, 2), (3, 3)]:
        sketches.put(events, Period(date(2024, 7, first_day), date(2024, 7, last_day)))
    stored_df = spark.read.parquet(str(tmp_path / "delay_sketches"))
    assert stored_df.agg(F.max(length("sketch"))).first()[0] < 8 * 3.1 * KLL_SKETCH_SIZE
    rows = collect_rows(sketches.between(Period.parse("2024-07-02..2024-07-09")))
    assert {row["scope"] for row in rows} == {"1", "network"}
    for row in rows:
        assert_within_rank_error(row, (ids * 7919 % 2999 + ids % 4 * 200)[ids % 4 > 0])


def test_reprocessing_overwrites_only_target_partitions_without_double_counting(
    spark, tmp_path
):
    def get_first_day_mtimes() -> dict:
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("delay_sketches/*07-01/*.parquet")
        }

    sketches = DelaySketches(StageStore(spark, str(tmp_path)))
    assert sketches.by_calendar().count() == 0
    invalid_rows = [(1, None, 5), (1, 7, None), (1, 7, -1), (1, 7, 3601)]
    sketches.put(
        arrivals(
            spark,
            (1, 7, 0),
            (1, 7, 0),
            (2, 7, 900),
            (2, 8, 900),
            (3, 9, 900),
            *invalid_rows,
        )
    )
    mtimes_before = get_first_day_mtimes()
    sketches.put(
        arrivals(spark, (1, 7, 55), (2, 7, 3600)),
        Period(date(2024, 7, 2), date(2024, 7, 3)),
    )
    assert mtimes_before and get_first_day_mtimes() == mtimes_before
    actual = sketches.between(Period.of(2024), {"least": 0.0, "most": 1.0}).collect()
    assert sorted(actual) == [("7", 3, 0, 3600), ("network", 3, 0, 3600)]
