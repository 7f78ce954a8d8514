"""Compare boosted quantile models of arrival delay against historical quantile baselines on held-out days."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofyear,
    inline,
    lit,
    struct,
)

from stopwise.functions.times import HOUR
from stopwise.models import boosted_quantiles
from stopwise.models.boosted_quantiles import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    PERCENTILES,
    BoostedQuantiles,
)
from stopwise.models.training import SCORED_ARRIVAL_COLUMNS
from stopwise.operators.joins import join_splittable
from stopwise.operators.losses import PinballLoss
from stopwise.operators.ordered import exact_quantiles, collapse_duplicates
from stopwise.sources import scratch

MODEL_NAMES = ("constant", "grouped", "boosted")

GROUP_KEY = ("product_id", "dow", "hour", "rained")
MIN_GROUP_SIZE = 30


def is_every_fifth_day() -> Column:
    """Return a predicate that is true when the operating day's day of year is divisible by five."""
    return dayofyear("operating_day") % 5 == 0


def predict_holdout(
    delays: DataFrame,
    areas: DataFrame,
    is_held_out: Column,
    tree_count: int = 100,
    depth: int = 5,
) -> DataFrame:
    """Predict `<model>_q<percentile>` on held-out daytime arrivals for all `MODEL_NAMES` and `PERCENTILES`.

    `constant` is the exact quantile over all training rows. `grouped` is the exact quantile per transport
    mode, weekday, hour and rain flag, falling back to `constant` for groups under `MIN_GROUP_SIZE` rows.
    `boosted` uses trees trained with pinball loss on `CATEGORICAL_FEATURES` and `NUMERIC_FEATURES`.
    `areas` must have one row per `bpuic`. Predictions are rounded to six decimals, and are null if there is
    no training data.
    """
    features_df = (
        boosted_quantiles.with_features(boosted_quantiles.filter_daytime(delays), areas)
        .withColumn("held_out", is_held_out)
        .select(
            *dict.fromkeys(
                [
                    *SCORED_ARRIVAL_COLUMNS,
                    *GROUP_KEY,
                    *CATEGORICAL_FEATURES,
                    *NUMERIC_FEATURES,
                    "held_out",
                ]
            )
        )
    )
    features_df = scratch.materialize(features_df, "model-rows")
    train_df = features_df.where("NOT held_out")

    global_quantiles = _compute_quantiles(train_df, ["held_out"]).first()
    group_quantiles = _compute_quantiles(train_df, GROUP_KEY).where(
        col("n_values") >= MIN_GROUP_SIZE
    )
    boosted_model = BoostedQuantiles.fit(train_df, tree_count, depth)
    holdout_df = boosted_model.predict(
        features_df.where("held_out"), [*SCORED_ARRIVAL_COLUMNS, *GROUP_KEY]
    )

    predictions = {}
    for percentile in PERCENTILES:
        constant = lit(global_quantiles and global_quantiles[f"q{percentile}"]).cast(
            "double"
        )
        predictions["constant", percentile] = constant
        predictions["grouped", percentile] = coalesce(f"q{percentile}", constant)
        predictions["boosted", percentile] = col(_name("boosted", percentile))
    rounded_cols = (
        F.round(predictions[pair], 6).alias(_name(*pair))
        for pair in product(MODEL_NAMES, PERCENTILES)
    )
    return join_splittable(holdout_df, group_quantiles, GROUP_KEY, "left").select(
        *SCORED_ARRIVAL_COLUMNS, *rounded_cols
    )


def compare_models(predictions: DataFrame) -> DataFrame:
    """Return the row count, coverage and mean pinball loss per model and percentile.

    Coverage is the fraction of delays at or below the prediction.
    """

    def build_metrics(model: str, percentile: int) -> Column:
        error = col("arr_delay_sec") - col(_name(model, percentile))
        return struct(
            lit(model).alias("model"),
            lit(percentile).alias("percent"),
            count("*").alias("n_rows"),
            avg((error <= 0).cast("int")).alias("coverage"),
            avg(PinballLoss(percentile / 100).of(error)).alias("pinball_loss"),
        )

    all_metrics = array(
        *(build_metrics(*pair) for pair in product(MODEL_NAMES, PERCENTILES))
    )
    return predictions.agg(all_metrics.alias("figures")).select(inline("figures"))


def _name(model: str, percentile: int) -> str:
    return f"{model}_q{percentile}"


def _compute_quantiles(train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    delay_counts = scratch.materialize(
        collapse_duplicates(train_df.select(*keys, "arr_delay_sec")), "delay-counts"
    )
    return exact_quantiles(
        delay_counts,
        keys,
        "arr_delay_sec",
        {f"q{p}": p / 100 for p in PERCENTILES},
        HOUR,
    )
