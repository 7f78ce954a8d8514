"""Tests for recorded connections, compared with a brute-force search, and for the missed-connection model."""

import random
from datetime import date, timedelta

import pytest

from stopwise.defaults import FIRST_HELD_OUT_DAY
from stopwise.delays.connections import CONNECTION_COLUMNS, recorded_connections
from stopwise.models.connections import MissModel
from stopwise.models.queries import missed_connection_model
from stopwise.sources.stages import StageStore
from tests.support import assert_same_rows, at, collect_rows, table

TRANSFER_TIME = timedelta(seconds=120)


def generate_reports(count: int) -> list[dict]:
    """Generate random stop events within a few minutes to produce many ties, duplicates and nulls."""
    rng = random.Random(2)
    timestamps = [
        None,
        *(at("2024-03-04 23:55") + timedelta(minutes=minute) for minute in range(12)),
    ]
    choices = {
        "operating_day": [date(2024, 3, 4), date(2024, 3, 5)],
        "bpuic": [1, 1, 1, 1, 2, 3, None],
        "line_id": ["A", "A", "A", "A", "B", "C", None],
        "trip_id": ["x", "y", "Z"],
        **dict.fromkeys(
            ("arr_time", "arr_actual", "dep_time", "dep_actual"), timestamps
        ),
        **dict.fromkeys(("failed", "unplanned", "transit"), [True] + [False, None] * 6),
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def latest(reports: list[dict], planned_col: str, actual_col: str) -> dict:
    latest_by_key = {}
    for row in reports:
        key = tuple(
            row[name]
            for name in ("operating_day", "bpuic", "line_id", "trip_id", planned_col)
        )
        if None not in (*key, row[actual_col]) and not (
            row["failed"] or row["unplanned"] or row["transit"]
        ):
            latest_by_key[key] = max(
                row[actual_col], latest_by_key.get(key, row[actual_col])
            )
    return latest_by_key


def test_connections_match_brute_force_search(spark):
    reports, expected = generate_reports(700), []
    departures = latest(reports, "dep_time", "dep_actual")
    for (day, stop, line, trip, arr_time), arr_actual in latest(
        reports, "arr_time", "arr_actual"
    ).items():
        candidates = [
            (dep_time, next_trip, next_line, dep_actual)
            for (
                *join_key,
                next_line,
                next_trip,
                dep_time,
            ), dep_actual in departures.items()
            if join_key == [day, stop]
            and next_line != line
            and dep_time >= arr_time + TRANSFER_TIME
        ]
        if candidates:
            dep_time, next_trip, _, dep_actual = min(candidates)
            outcome = (
                next_trip,
                (dep_time - arr_time - TRANSFER_TIME).seconds,
                int(dep_actual - arr_actual < TRANSFER_TIME),
            )
            expected.append(
                dict(
                    zip(
                        CONNECTION_COLUMNS,
                        (day, stop, line, trip, arr_time, *outcome),
                        strict=True,
                    )
                )
            )
    assert len(expected) > 100
    assert_same_rows(
        recorded_connections(
            table(spark, "stop_events", reports), TRANSFER_TIME.seconds
        ),
        expected,
    )


@pytest.mark.slow
def test_saved_model_beats_constant_baseline_on_holdout(
    spark, large_data_dir, tmp_path
):
    predictions = missed_connection_model(
        spark, large_data_dir, output_dir=str(tmp_path)
    )
    store = StageStore(spark, str(tmp_path))
    report = store.read("missed_connection_report").first()
    assert report.auc_roc > 0.75 and report.mse < report.constant_mse

    holdout_df = store.read("recorded_connections").where(
        f"operating_day >= '{FIRST_HELD_OUT_DAY}'"
    )
    rescored_df = (
        MissModel.load(store)
        .score(holdout_df)
        .select(*CONNECTION_COLUMNS, "prob_missed")
    )
    assert_same_rows(
        rescored_df, collect_rows(predictions.where("held_out").drop("held_out"))
    )
