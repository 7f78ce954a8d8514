"""Tests for connection extraction and model training at scale."""

from stopwise.delays.connections import recorded_connections
from stopwise.models.connections import MissModel
from stopwise.models.training import BLOCKED_MIN_ROWS_CONF
from stopwise.operators.boosting import Ensemble
from stopwise.session import with_settings
from stopwise.sources.stages import StageStore
from stopwise.sources.tables import SCHEMAS
from tests.support import get_physical_plan


def test_departure_deduplication_avoids_sort_aggregate(spark, tmp_path):
    events = spark.read.schema(SCHEMAS["stop_events"]).parquet(str(tmp_path))
    assert "SortAggregate" not in get_physical_plan(recorded_connections(events, 120))


def test_block_trained_model_can_be_saved_and_loaded(spark, tmp_path):
    df = (
        with_settings(spark, {BLOCKED_MIN_ROWS_CONF: "1"})
        .range(0, 100, 1, 1)
        .selectExpr(
            "DATE '2024-05-01' AS operating_day",
            "1 AS bpuic",
            "TIMESTAMP_NTZ '2024-05-01 08:00' AS arr_time",
            "id % 2 * 600 AS slack_sec",
            "0D AS precip_hrly",
            "int(1 - id % 2) AS missed",
        )
    )
    store = StageStore(spark, str(tmp_path))
    models = MissModel.train(df, store), MissModel.load(store)
    trained_probs, loaded_probs = (
        dict(model.score(df).select("missed", "prob_missed").collect())
        for model in models
    )
    assert isinstance(models[1].trees, Ensemble)
    assert (
        loaded_probs == trained_probs
        and trained_probs[0] < 0.02
        and trained_probs[1] > 0.98
    )
