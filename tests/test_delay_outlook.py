"""Tests for boosted quantile forecasts on a known delay distribution, and for model persistence."""

import random
from datetime import datetime

import pytest

from stopwise.models import queries
from stopwise.models.boosted_quantiles import (
    SERVICE_HOUR_KEY,
    BoostedQuantiles,
    filter_daytime,
    with_features,
)
from stopwise.sources.literal import create_literal_df
from stopwise.sources.scratch import materialize
from stopwise.sources.stages import StageStore
from tests.support import assert_same_rows, collect_rows

DELAYS_SCHEMA = """bpuic bigint, stop_name string, product_id string, dow int, arr_time timestamp_ntz,
    total_daily_precip double, arr_delay_sec bigint"""
AREAS_SCHEMA = "bpuic bigint, area int"


def longest_delay(station: int, precip_mm: float) -> int:
    return 100 + 50 * (station == 2) + 50 * (precip_mm > 0)


def arrival(station: int, hour: int, precip_mm: float, delay_sec: int) -> tuple:
    return (
        station,
        f"Stop {station}",
        None,
        1,
        datetime(2024, 7, 1, hour),
        precip_mm,
        delay_sec,
    )


@pytest.mark.slow
def test_forecast_recovers_quantiles_by_stop_and_precipitation(spark, tmp_path):
    rng = random.Random(1)
    store = StageStore(spark, str(tmp_path))
    cases = [(station, precip_mm) for station in (1, 2) for precip_mm in (0.0, 8.0)]
    rows = [
        arrival(case[0], 8, case[1], rng.randint(0, longest_delay(*case)))
        for case in cases * 1500
    ]
    delays = create_literal_df(spark, [*rows, arrival(3, 23, 0.0, 9999)], DELAYS_SCHEMA)
    areas = create_literal_df(spark, [(1, 0)], AREAS_SCHEMA)
    training_df = materialize(with_features(filter_daytime(delays), areas), "training")
    BoostedQuantiles.fit(training_df, trees=30, depth=2).save(store)
    forecasts = (
        BoostedQuantiles.load(store).outlook(delays, areas, [8, 0, 0.0]).collect()
    )
    assert sorted((row.bpuic, row.total_daily_precip) for row in forecasts) == cases
    for row in forecasts:
        expected = [
            quantile * longest_delay(row.bpuic, row.total_daily_precip)
            for quantile in (0.1, 0.5, 0.9)
        ]
        assert [row.q10, row.q50, row.q90] == pytest.approx(
            expected, abs=8
        ) and row.n_rows == 3000


def test_model_fit_on_empty_history_is_saved_and_predicts_nulls(spark, tmp_path):
    delays = create_literal_df(spark, [arrival(1, 8, 0.0, 5)], DELAYS_SCHEMA)
    areas = create_literal_df(spark, [], AREAS_SCHEMA)
    store = StageStore(spark, str(tmp_path))
    BoostedQuantiles.fit(
        with_features(filter_daytime(delays.limit(0)), areas), 2, 2
    ).save(store)
    assert BoostedQuantiles.is_saved(store) and not BoostedQuantiles.is_saved(
        store.with_settings(depth=3)
    )
    forecasts = BoostedQuantiles.load(store).outlook(delays, areas, [1.0]).collect()
    assert forecasts == [(1, None, 1, 8, 1.0, 1, None, None, None)]


@pytest.mark.slow
def test_job_covers_all_service_hours_and_reuses_saved_model(
    spark, data_dir, database, tmp_path, monkeypatch
):
    options = {"tree_count": 3, "depth": 3, "output_dir": str(tmp_path)}
    first_run = collect_rows(queries.delay_outlook(spark, data_dir, **options))
    history = [
        row | {"hour": row["arr_time"].hour}
        for row in database.result("delays_with_daily_weather")
    ]
    service_hours = {
        tuple(map(row.get, SERVICE_HOUR_KEY))
        for row in history
        if 7 <= row["hour"] <= 20
    }
    assert {
        tuple(map(row.get, SERVICE_HOUR_KEY)) for row in first_run
    } == service_hours and len(first_run) == 2 * len(service_hours)
    assert all(row["q10"] <= row["q50"] <= row["q90"] for row in first_run)

    monkeypatch.delattr(BoostedQuantiles, "fit")
    second_run = queries.delay_outlook(spark, data_dir, precip_mm=[10], **options)
    assert_same_rows(
        second_run, [row for row in first_run if row["total_daily_precip"] == 10]
    )
