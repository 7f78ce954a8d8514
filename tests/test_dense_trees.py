"""Tests for block-based tree training, compared with Spark ML."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from stopwise.models import trees
from stopwise.models.training import BLOCKED_MIN_ROWS_CONF, BoostingConfig, TreeModel
from stopwise.session import rebind_to_session, with_settings
from stopwise.sources.scratch import materialize
from tests.support import get_physical_plan


@pytest.mark.parametrize("classify", [True, False])
def test_large_input_uses_blocked_training_and_matches_spark_ml(spark, classify):
    # The row count equals the number of quantiles, so both trainers derive their bins from identical values.
    df = spark.range(0, 4096, 1, 1).selectExpr(
        "id",
        "DATE '2024-05-01' AS operating_day",
        "string(id) AS trip_id",
        "id % 3 AS bpuic",
        "id % 5 AS dow",
        "greatest(randn(1), 0) AS precip",
        "rand(2) AS place",
        "randn(3) AS noise",
    )
    df, delay = materialize(df, "rows"), expr(
        "9 * dow + 40 * precip * place + 10 * noise"
    )
    model = TreeModel(
        BoostingConfig(classify, trees=4, depth=3), ["dow"], ["precip", "place"]
    )
    target = delay > 30 if classify else delay
    spark_ml_df, blocked_df = (
        model.fit_and_score(rebind_to_session(session, df), target, lit(True), "score")
        for session in (spark, with_settings(spark, {BLOCKED_MIN_ROWS_CONF: "4096"}))
    )
    assert "ArrowEvalPython" in get_physical_plan(
        blocked_df
    ) and "ArrowEvalPython" not in get_physical_plan(spark_ml_df)
    expected = dict(spark_ml_df.select("id", "score").collect())
    assert dict(blocked_df.select("id", "score").collect()) == pytest.approx(
        expected, abs=1e-5
    )


def test_delay_sign_and_magnitude_models_use_blocked_training(spark, monkeypatch):
    monkeypatch.delattr(BoostingConfig, "fit")
    for name in ("DELAY_SIGN", "DELAY_SIZE"):
        model = getattr(trees, name)
        monkeypatch.setattr(
            trees, name, replace(model, boosting=replace(model.boosting, trees=2))
        )
    delays = (
        with_settings(spark, {BLOCKED_MIN_ROWS_CONF: "1"})
        .range(0, 200, 1, 1)
        .selectExpr(
            "DATE '2024-05-01' AS operating_day",
            "string(id) AS trip_id",
            "1 AS bpuic",
            "'A' AS site",
            "make_timestamp_ntz(2024, 5, 1, int(8 + id % 2), 0, 0) AS arr_time",
            "'Bus' AS product_id",
            "id % 2 * 120 - 30 AS arr_delay_sec",
            "'Post' AS stop_name",
            "0D AS total_daily_precip",
            "47D AS stop_lat",
            "8D AS stop_lon",
            "3 AS dow",
        )
    )
    predictions = dict(
        trees.predict_signed_delays(delays)
        .select("arr_delay_sec", "predicted_sec")
        .collect()
    )
    assert predictions == pytest.approx({-30: -30, 90: 90})
