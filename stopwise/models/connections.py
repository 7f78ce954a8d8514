"""Predict the probability of missing a connection from its slack, stop, weekday, hour and precipitation."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, hour, lit

from stopwise.functions.times import HOUR, floor_time, iso_weekday
from stopwise.models.training import BoostingConfig
from stopwise.network.stops import select_stations
from stopwise.operators import dense_trees, metrics, saved_trees
from stopwise.operators.boosting import Ensemble
from stopwise.operators.encoding import TargetEncoding, target_means
from stopwise.operators.joins import join_splittable
from stopwise.sources import scratch
from stopwise.sources.stages import StageStore

# Misses are rare, so a lower learning rate would greatly overestimate the risk of safe connections.
_BOOSTING_CONFIG = BoostingConfig(classify=True, trees=30, depth=4, step=0.5)

# Arrivals at the same stop and day can connect to the same departure, so they share a target-encoding fold.
_FOLD_KEY = ("operating_day", "bpuic")
_CATEGORICAL_FEATURES = ("bpuic",)

_STOP_RATES = "missed_connection_stop_rates"
_TREES = "missed_connection_trees"


def with_precipitation(
    connections: DataFrame, region_stops: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add `precip_hrly` for the stop's first region (by `uuid`) and scheduled arrival hour; 0 if unknown."""
    station_regions = (
        select_stations(region_stops).groupBy("bpuic").agg(F.min("uuid").alias("uuid"))
    )
    return (
        connections.withColumn("hour_start", floor_time(col("arr_time"), HOUR))
        .transform(join_splittable, station_regions, ["bpuic"], "left")
        .transform(join_splittable, weather, ["uuid", "hour_start"], "left")
        .select(
            *connections.columns, coalesce("precip_hrly", lit(0.0)).alias("precip_hrly")
        )
    )


@dataclass(frozen=True)
class MissModel:
    """Boosted classifier with target-encoded stop miss rates. `trees` is None without training data."""

    encoding: TargetEncoding
    trees: GBTClassificationModel | Ensemble | None

    @classmethod
    def train(cls, train_df: DataFrame, store: StageStore) -> "MissModel":
        """Train on the `missed` label and save the target encoding and trees as stages."""
        miss_rates = store.write(
            _STOP_RATES,
            target_means(train_df, _CATEGORICAL_FEATURES, "missed", _FOLD_KEY),
        )
        encoding = TargetEncoding(miss_rates, _CATEGORICAL_FEATURES, _FOLD_KEY)
        examples = _with_features(train_df, encoding).withColumnRenamed(
            "missed", "target"
        )
        if _BOOSTING_CONFIG.suits_blocks(train_df):
            trees = _BOOSTING_CONFIG.fit_in_blocks(
                scratch.materialize(examples["numbers", "target"], "examples")
            )
            store.write(_TREES, saved_trees.serialize_models(store.spark, [trees]))
        elif (trees := _BOOSTING_CONFIG.fit(examples)) is not None:
            store.write_model(_TREES, trees)
        return cls(encoding, trees)

    @classmethod
    def load(cls, store: StageStore) -> "MissModel":
        """Load the model most recently saved by `train`."""
        miss_rates = store.read(_STOP_RATES)
        if miss_rates.dropna(subset=["feature"]).isEmpty():
            trees = None
        elif _TREES in store.readable_stages():
            (trees,) = saved_trees.deserialize_models(store.read(_TREES))
        else:
            trees = GBTClassificationModel.load(store.path(_TREES))
        return cls(TargetEncoding(miss_rates, _CATEGORICAL_FEATURES, _FOLD_KEY), trees)

    def score(self, connections: DataFrame) -> DataFrame:
        """Add `prob_missed`, which is 0 if there are no trees. Unseen stops use the global mean miss rate."""
        score_fn = (
            dense_trees.score
            if isinstance(self.trees, Ensemble)
            else _BOOSTING_CONFIG.score
        )
        scored = score_fn(
            self.trees, _with_features(connections, self.encoding), "prob_missed"
        )
        return scored.select(*connections.columns, "prob_missed")


def _with_features(connections: DataFrame, encoding: TargetEncoding) -> DataFrame:
    time_features = (iso_weekday(col("operating_day")), hour("arr_time"))
    features = array(
        "slack_sec", *encoding.columns, *time_features, "precip_hrly"
    ).cast("array<double>")
    return encoding.apply(connections).withColumns(
        {"numbers": features, "features": array_to_vector(features)}
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row with holdout ROC AUC and MSE, plus the MSE of always predicting the training miss rate."""
    missed = col("missed")
    holdout_df = predictions.where("held_out")
    train_miss_rate = (
        predictions.where(~col("held_out")).agg(avg(missed)).first()[0] or 0.0
    )
    holdout_metrics = holdout_df.agg(
        avg(missed).alias("miss_rate"),
        avg((col("prob_missed") - missed) ** 2).alias("mse"),
        avg((train_miss_rate - missed) ** 2).alias("constant_mse"),
    ).first()
    return metrics.binary_report(holdout_df, "prob_missed", "missed").select(
        "n_rows",
        "auc_roc",
        *(
            lit(value).cast("double").alias(name)
            for name, value in holdout_metrics.asDict().items()
        ),
    )
