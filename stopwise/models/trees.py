"""Tree models that predict lateness and delay from the modelling table and from trajectories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from stopwise.delays.events import PLAUSIBLE_DELAY_SEC, RUN_KEY, late_flag
from stopwise.delays.recent import with_recent_delays
from stopwise.models.training import (
    DAYTIME_HOURS,
    SCORED_ARRIVAL_COLUMNS,
    BoostingConfig,
    TreeModel,
    with_hour_and_wet,
)
from stopwise.sources import scratch

# Delay range for the single-model regression; rare outliers would otherwise dominate its squared error.
TYPICAL_DELAY_RANGE_SEC = (-300, 600)

LATE_ARRIVAL_MODEL = TreeModel(
    BoostingConfig(classify=True, trees=30, depth=6, row_share=0.8),
    categories=("bpuic", "site", "dow", "hour", "rained", "product_id", "stop_name"),
    numbers=("total_daily_precip", "past_late_rate"),
)
LATE_CALL_MODEL = TreeModel(
    BoostingConfig(classify=True, trees=100, depth=8),
    categories=("bpuic", "trip_id", "wx_phrase"),
    numbers=("hist_rate", "hist_obs", "temp", "rh", "precip_hrly", "hour"),
)
_DELAY_FEATURES = {
    "categories": ("dow", "product_id", "stop_name"),
    "numbers": ("hour", "total_daily_precip", "wet", "stop_lat", "stop_lon"),
}
DELAY_MODEL = TreeModel(
    BoostingConfig(classify=False, trees=20, depth=5, step=0.2), **_DELAY_FEATURES
)
DELAY_SIGN = TreeModel(
    BoostingConfig(classify=True, trees=20, depth=5), **_DELAY_FEATURES
)
DELAY_SIZE = TreeModel(
    BoostingConfig(classify=False, trees=50, depth=5), **_DELAY_FEATURES
)


def _materialize_model_input(
    df: DataFrame, model: TreeModel, *output_cols: str
) -> DataFrame:
    """Materialize only the model's feature and output columns. Actual times are never used as features."""
    required_cols = dict.fromkeys([*output_cols, *model.categories, *model.numbers])
    return scratch.materialize(df.select(*required_cols), "model-rows")


def _with_predicted_label(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn("predicted", (col("prob_late") > 0.5).cast("int"))


def predict_late_arrivals(delays: DataFrame, is_held_out: Column) -> DataFrame:
    """Predict the probability that each arrival with a plausible delay is over five minutes late."""
    delay = col("arr_delay_sec")
    df = with_hour_and_wet(
        with_recent_delays(delays.where(delay.between(*PLAUSIBLE_DELAY_SEC)))
    )
    df = df.withColumns({"late": late_flag(delay), "held_out": is_held_out})
    output_cols = (*SCORED_ARRIVAL_COLUMNS, "late", "held_out")
    scored_df = LATE_ARRIVAL_MODEL.fit_and_score(
        _materialize_model_input(df, LATE_ARRIVAL_MODEL, *output_cols),
        col("late"),
        ~col("held_out"),
        "prob_late",
    )
    return _with_predicted_label(scored_df.select(*output_cols, "prob_late"))


def predict_late_calls(call_features: DataFrame) -> DataFrame:
    """Predict the probability that each trajectory call is late. Predictions are in-sample."""
    output_cols = (*RUN_KEY, "sequence", "bpuic", "late")
    df = _materialize_model_input(
        call_features.fillna({"hour": -1}), LATE_CALL_MODEL, *output_cols
    )
    scored_df = LATE_CALL_MODEL.fit_and_score(df, col("late"), lit(True), "prob_late")
    return _with_predicted_label(scored_df.select(*output_cols, "prob_late"))


def predict_delays(located_delays: DataFrame, is_held_out: Column) -> DataFrame:
    """Predict the delay in seconds of each arrival within `TYPICAL_DELAY_RANGE_SEC`."""
    delay = col("arr_delay_sec")
    df = with_hour_and_wet(
        located_delays.where(delay.between(*TYPICAL_DELAY_RANGE_SEC)), "dep_time"
    )
    output_cols = (*SCORED_ARRIVAL_COLUMNS, "held_out")
    df = _materialize_model_input(
        df.withColumn("held_out", is_held_out), DELAY_MODEL, *output_cols
    )
    scored_df = DELAY_MODEL.fit_and_score(df, delay, ~col("held_out"), "predicted_sec")
    return scored_df.select(*output_cols, "predicted_sec")


def predict_signed_delays(located_delays: DataFrame) -> DataFrame:
    """Predict each daytime arrival's delay by combining a sign classifier with a magnitude regressor."""
    delay = col("arr_delay_sec")
    magnitude = col("magnitude_sec")
    all_rows = lit(True)
    df = with_hour_and_wet(located_delays).where(col("hour").between(*DAYTIME_HOURS))
    df = _materialize_model_input(df, DELAY_SIZE, *SCORED_ARRIVAL_COLUMNS)
    df = DELAY_SIGN.fit_and_score(df, delay >= 0, all_rows, "prob_late")
    df = DELAY_SIZE.fit_and_score(df, F.abs(delay), all_rows, "magnitude_sec")
    return df.withColumn("magnitude_sec", greatest(magnitude, lit(0.0))).select(
        *SCORED_ARRIVAL_COLUMNS,
        "prob_late",
        magnitude,
        when(col("prob_late") >= 0.5, magnitude)
        .otherwise(-magnitude)
        .alias("predicted_sec"),
    )
