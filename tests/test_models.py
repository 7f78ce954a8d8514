"""Tests that models return one row per arrival and outperform a constant baseline on held-out data."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from stopwise.models import quantiles, queries
from stopwise.models.training import SCORED_ARRIVAL_COLUMNS
from stopwise.sources.stages import StageStore
from tests.support import assert_same_rows


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.fixture(scope="module")
def run(spark, data_dir, shared_output):
    return (
        lambda query: query(spark, data_dir, output_dir=shared_output)
        .toArrow()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def stored(spark, shared_output):
    return StageStore(spark, shared_output).read


@pytest.fixture(scope="module")
def assert_covers(database):
    """Return a helper asserting that predictions cover exactly the modelling rows matching `predicate`."""
    input_df = pd.DataFrame(database.result("delays_with_daily_weather"))[
        list(SCORED_ARRIVAL_COLUMNS)
    ]

    def check(predictions, predicate):
        assert_same_rows(
            predictions[input_df.columns].to_dict("records"),
            input_df[predicate(input_df)].to_dict("records"),
        )
        if "held_out" in predictions:
            assert predictions.held_out.mean() == pytest.approx(0.2, abs=0.02)
            splits_per_arrival = predictions.groupby(
                ["operating_day", "trip_id", "bpuic", "arr_time"]
            ).held_out.nunique()
            assert splits_per_arrival.max() == 1

    return check


@pytest.mark.slow
def test_delay_quantiles(run, assert_covers):
    predictions = run(queries.delay_quantile_model)
    assert_covers(predictions, lambda df: df.arr_time.dt.hour.between(7, 20))
    assert (
        (predictions.q10 <= predictions.q50) & (predictions.q50 <= predictions.q90)
    ).all()
    test_df = predictions[predictions.held_out]
    train_median = predictions.arr_delay_sec[~predictions.held_out].median()
    coverage = [
        (test_df.arr_delay_sec <= test_df[column]).mean()
        for column in ("q10", "q50", "q90")
    ]
    assert coverage == pytest.approx([0.1, 0.5, 0.9], abs=0.05)
    assert (test_df.q50 - test_df.arr_delay_sec).abs().mean() < (
        train_median - test_df.arr_delay_sec
    ).abs().mean()


def test_stop_with_few_samples_falls_back_to_area_quantiles(spark):
    areas = spark.range(20).selectExpr("id AS bpuic", "INT(id % 2) AS area")
    delays = spark.range(400).selectExpr(
        "DATE '2024-03-04' AS operating_day",
        "STRING(id) AS trip_id",
        "id % 20 AS bpuic",
        "'A' AS site",
        "TIMESTAMP_NTZ '2024-03-04 08:00:00' AS arr_time",
        "id % 2 * 600 AS arr_delay_sec",
        "STRING(id % 20) AS stop_name",
        "'Bus' AS product_id",
        "0.0 AS total_daily_precip",
    )
    predictions = quantiles.predict_quantiles(delays, areas, col("bpuic") < 2).collect()
    assert len(predictions) == 400
    assert all(row.q10 == row.q90 == row.arr_delay_sec for row in predictions)


def test_model_supports_time_based_holdout(spark, tiny_data_dir):
    cutoff = date(2024, 10, 20)
    predictions = queries.delay_quantile_model(
        spark, tiny_data_dir, first_held_out_day=cutoff
    ).collect()
    assert {(row.operating_day >= cutoff, row.held_out) for row in predictions} == {
        (False, False),
        (True, True),
    }


@pytest.mark.slow
def test_stops_are_assigned_to_nearest_area_centroid(run):
    stops = run(queries.stop_area_clusters).sort_values("bpuic")
    positions = stops[["stop_lat", "stop_lon"]].to_numpy()
    centroids = stops.groupby("area")[["center_lat", "center_lon"]].first().to_numpy()
    assert len(centroids) == 10
    assert (
        np.linalg.norm(positions[:, None] - centroids, axis=2).argmin(axis=1)
        == stops.area
    ).all()
    for area, centroid in enumerate(centroids):
        assert np.allclose(
            np.average(positions, axis=0, weights=stops.n_rows * (stops.area == area)),
            centroid,
        )
    assert list(run(queries.stop_area_clusters).sort_values("bpuic").area) == list(
        stops.area
    )
