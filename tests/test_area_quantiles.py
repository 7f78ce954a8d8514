"""Tests for delay quantiles by stop, hour and rain, compared with NumPy on the same history."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from stopwise.models import areas, queries
from stopwise.sources.literal import create_literal_df
from tests.support import assert_same_rows


@pytest.mark.slow
def test_quantiles_use_most_specific_group_with_enough_rows(
    spark, data_dir, database, shared_output
):
    clusters = queries.stop_area_clusters(
        spark, data_dir, output_dir=shared_output
    ).collect()
    area_by_station = {str(stop.bpuic): stop.area for stop in clusters}
    centroids = {stop.area: (stop.center_lat, stop.center_lon) for stop in clusters}
    history = defaultdict(list)
    for row in database.result("delays_with_daily_weather"):
        station = str(row["bpuic"])
        for group in (
            ("stop", station),
            ("area", area_by_station.get(station)),
            ("all", None),
        ):
            history[group, row["arr_time"].hour, row["rained"]].append(
                row["arr_delay_sec"]
            )

    expected = []
    stop_coords = {
        row["stop_id"]: (row["stop_lat"], row["stop_lon"])
        for row in database.result("region_stops")
    }
    for (stop, coords), hour, rained in product(
        stop_coords.items(), range(7, 21), (False, True)
    ):
        station = stop.split(":")[0]
        area = area_by_station.get(
            station,
            min(
                (math.dist(coords, center), area) for area, center in centroids.items()
            )[1],
        )
        groups = {"stop": station, "area": area, "all": None}
        delays = {
            basis: history[(basis, group), hour, rained]
            for basis, group in groups.items()
        }
        basis = next((basis for basis in groups if len(delays[basis]) >= 30), "all")
        sample = delays[basis]
        expected.append(
            {
                "stop_id": stop,
                "hour": hour,
                "rained": rained,
                "own_rows": len(delays["stop"]),
                "area": area,
            }
            | {"basis": basis, "n_rows": len(sample)}
            | {
                f"q{pct}": float(np.percentile(sample, pct)) if sample else None
                for pct in (10, 50, 90)
            }
        )
    assert {row["basis"] for row in expected} == {"stop", "area", "all"}
    assert_same_rows(
        queries.area_delay_quantiles(spark, data_dir, output_dir=shared_output),
        expected,
    )


def test_empty_history_returns_rows_with_null_area_and_quantiles(spark):
    stops = create_literal_df(
        spark, [("x1", 47.0, 8.0)], "stop_id string, stop_lat double, stop_lon double"
    )
    delays = create_literal_df(
        spark,
        [],
        "bpuic long, arr_time timestamp_ntz, rained boolean, arr_delay_sec long",
    )
    empty_clusters = create_literal_df(
        spark, [], "bpuic long, area int, center_lat double, center_lon double"
    )
    actual = (
        areas.delay_quantiles(stops, delays, empty_clusters)
        .drop("hour", "rained")
        .collect()
    )
    assert actual == [("x1", 0, None, "all", 0, None, None, None)] * 28
