"""Test sensor drift detection and altitude clustering, with pandas and NumPy reference helpers."""

import math
import random
from datetime import date, timedelta

import pandas as pd
import pytest

from stopwise.operators.clustering import find_elbow
from stopwise.sensors import detection, queries, sites
from stopwise.sources.literal import create_literal_df
from stopwise.sources.stages import StageStore
from tests.exhaustive import cross_validation_residuals, fit_least_squares
from tests.support import assert_same_rows, at, table

CLIMATE_FEATURES = ["temperature", "humidity"]
DRIFT_START = at("2017-10-24")


def training(readings, features):
    train_pdf = readings[readings.index < DRIFT_START].dropna(subset=["co2", *features])
    return train_pdf[list(features)].to_numpy(), train_pdf.co2.to_numpy()


def expected_predictions(readings, features):
    intercept, *coefficients = fit_least_squares(*training(readings, features))
    margin = 1.96 * cross_validation_residuals(*training(readings, features)).std()
    for slot, predicted in (
        (intercept + readings[list(features)] @ coefficients).dropna().items()
    ):
        yield slot.to_pydatetime(), (
            None if math.isnan(readings.co2[slot]) else readings.co2[slot]
        ), predicted, margin


def assert_rows(result_df, expected):
    assert expected
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


def test_detect_drift_ignores_spikes_and_shifts_common_to_all_sensors(spark):
    rng = random.Random(10)
    drift_by_sensor = {"0": (9, 80), "1": (9, 80), "5": (15, -60)}
    rows = [("silent", "site", at("2017-10-01"), None, 10.0, 50.0)]
    for sensor in map(str, range(9)):
        start_day, shift = drift_by_sensor.get(sensor, (1, 0))
        for slot in (
            at("2017-10-01") + timedelta(hours=2 * step) for step in range(12 * 20)
        ):
            common_shift = 150 * (slot.day >= 12)
            spike = 2000 * (rng.random() < 0.02)
            co2 = (
                400
                + 9 * int(sensor)
                + common_shift
                + spike
                + shift * (slot.day >= start_day)
                + rng.gauss(0, 8)
            )
            rows.append((sensor, "site", slot, co2, 10.0 + int(sensor), 50.0))
    schema = """sensor_unit_id string, location_name string, slot timestamp_ntz, co2 double,
        temperature double, humidity double"""

    results = detection.detect_drift(create_literal_df(spark, rows, schema)).collect()
    assert len(results) == 10
    assert {
        row.sensor_unit_id: (row.drift_start, row.shift_ppm)
        for row in results
        if row.drifting
    } == {
        sensor: (date(2017, 10, day), pytest.approx(shift, abs=5))
        for sensor, (day, shift) in drift_by_sensor.items()
    }


def cluster_altitudes(spark, altitudes):
    rows = [
        {"location_name": str(i), "altitude": altitude}
        for i, altitude in enumerate(altitudes)
    ]
    clusters_df, distortion_df = sites.cluster_by_altitude(
        table(spark, "sensor_sites", rows)
    )
    return sorted(clusters_df.drop("location_name").collect()), dict(
        distortion_df.collect()
    )


def test_elbow_method_finds_three_altitude_clusters(spark):
    centroids = enumerate([400.0, 520.0, 700.0])
    expected = [
        (mean + offset, 3, cluster_id, mean)
        for cluster_id, mean in centroids
        for offset in (-2, 0, 0, 2)
    ]
    clusters, distortion_by_k = cluster_altitudes(
        spark, [None, *(site[0] for site in expected)]
    )
    assert clusters == expected
    assert sorted(distortion_by_k) == list(range(2, 10)) and distortion_by_k[
        3
    ] == pytest.approx(24)


def test_single_distinct_altitude_forms_one_cluster(spark):
    assert cluster_altitudes(spark, [400.0, 400.0]) == ([(400, 1, 0, 400)] * 2, {})
    assert cluster_altitudes(spark, [None]) == ([], {})


@pytest.mark.slow
def test_altitude_job_selects_elbow_of_decreasing_distortion_curve(
    spark, large_data_dir, tmp_path
):
    clusters = queries.altitude_clusters(
        spark, large_data_dir, output_dir=str(tmp_path)
    ).toPandas()
    distortion_by_k = dict(
        sorted(StageStore(spark, str(tmp_path)).read("altitude_distortion").collect())
    )
    assert (
        list(distortion_by_k) == list(range(2, 20))
        and pd.Series(distortion_by_k).is_monotonic_decreasing
    )
    centroids = clusters.groupby("cluster_id").altitude.mean()
    assert (
        set(clusters.k) == {find_elbow(distortion_by_k)} == {len(centroids)}
        and centroids.is_monotonic_increasing
    )
    assert [
        (centroids - altitude).abs().idxmin() for altitude in clusters.altitude
    ] == list(clusters.cluster_id)
