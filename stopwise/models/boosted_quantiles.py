"""Fit, save and apply gradient-boosted quantile regression models (pinball loss) for arrival delay."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_sort, count, explode, lit, mode

from stopwise.models.training import DAYTIME_HOURS
from stopwise.operators import saved_trees
from stopwise.operators.boosting import Ensemble, FitSpec, train_ensembles
from stopwise.operators.encoding import OneHotEncoding, feature_dictionary
from stopwise.operators.joins import join_splittable
from stopwise.operators.losses import PinballLoss
from stopwise.sources import scratch
from stopwise.sources.stages import StageStore

PERCENTILES = (10, 50, 90)
PREDICTION_COLUMNS = tuple(f"boosted_q{percentile}" for percentile in PERCENTILES)

CATEGORICAL_FEATURES = ("dow", "product_id", "stop_name", "area")
NUMERIC_FEATURES = (
    "hour",
    "total_daily_precip",
    "wet",
    "hour_by_precip",
    "hour_by_wet",
)

# Together with daily precipitation, these columns identify a row of the outlook.
SERVICE_HOUR_KEY = ("bpuic", "product_id", "dow", "hour")


def filter_daytime(delays: DataFrame) -> DataFrame:
    """Add the scheduled arrival `hour` and keep only arrivals within `DAYTIME_HOURS`."""
    return delays.withColumn("hour", F.hour("arr_time")).where(
        F.col("hour").between(*DAYTIME_HOURS)
    )


def with_features(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the stop's `area` and the derived `NUMERIC_FEATURES`. `areas` must have one row per `bpuic`."""
    hour = F.col("hour")
    precip = F.col("total_daily_precip")
    wet = (precip > 0).cast("int")
    joined_df = join_splittable(df, areas.select("bpuic", "area"), ["bpuic"], "left")
    return joined_df.withColumns(
        {"wet": wet, "hour_by_precip": hour * precip, "hour_by_wet": hour * wet}
    )


@dataclass(frozen=True)
class BoostedQuantiles:
    """A feature dictionary and one ensemble for each of `PERCENTILES` (none without training data)."""

    dictionary: DataFrame
    ensembles: Sequence[Ensemble]

    STAGES = ("quantile_model_dictionary", "quantile_model_trees")

    @classmethod
    def fit(cls, train_df: DataFrame, trees: int, depth: int) -> "BoostedQuantiles":
        """Fit `arr_delay_sec` on a materialized table with `CATEGORICAL_FEATURES` and `NUMERIC_FEATURES`."""
        dictionary = scratch.materialize(
            feature_dictionary(train_df, CATEGORICAL_FEATURES, NUMERIC_FEATURES),
            "dictionary",
        )
        if dictionary.isEmpty():
            return cls(dictionary, [])
        encoding = OneHotEncoding(dictionary)
        examples = encoding.with_entries(
            train_df.withColumn("target", F.col("arr_delay_sec")), ["target"]
        )
        examples = scratch.materialize(examples, "examples")
        fit_specs = [
            FitSpec(PinballLoss(percentile / 100), depth) for percentile in PERCENTILES
        ]
        return cls(
            dictionary,
            train_ensembles(examples, encoding.indicator_counts, fit_specs, trees),
        )

    @classmethod
    def load(cls, store: StageStore) -> "BoostedQuantiles":
        """Load the model written by `save`."""
        dictionary, trees = map(store.read, cls.STAGES)
        return cls(dictionary, saved_trees.deserialize_models(trees))

    @classmethod
    def is_saved(cls, store: StageStore) -> bool:
        """Return whether all model stages are saved and reusable under the store's settings."""
        return all(map(store.can_reuse, cls.STAGES))

    def save(self, store: StageStore) -> None:
        """Save the model to `store`, overwriting any existing one."""
        tables = (
            self.dictionary,
            saved_trees.serialize_models(store.spark, self.ensembles),
        )
        for stage, table in zip(self.STAGES, tables, strict=True):
            store.write(stage, table)

    def predict(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` and `PREDICTION_COLUMNS`. Predictions are null if there was no training data."""
        predictions = [model.predict() for model in self.ensembles] or [
            lit(None)
        ] * len(PERCENTILES)
        prediction_cols = (
            col.cast("double").alias(name)
            for name, col in zip(PREDICTION_COLUMNS, predictions, strict=True)
        )
        return (
            OneHotEncoding(self.dictionary)
            .with_entries(df, keep_cols)
            .select(*keep_cols, *prediction_cols)
        )

    def outlook(
        self, delays: DataFrame, areas: DataFrame, precip_mm: Sequence[float]
    ) -> DataFrame:
        """Predict `q10`, `q50` and `q90` per `SERVICE_HOUR_KEY` in `delays` and daily total in `precip_mm`.

        The quantiles are fitted independently and may cross, so they are sorted, which never increases their
        total loss. `n_rows` counts the recorded arrivals for each key, regardless of weather.
        """
        service_hours = filter_daytime(delays).groupBy(*SERVICE_HOUR_KEY)
        service_hours = service_hours.agg(
            count("*").alias("n_rows"), mode("stop_name", True).alias("stop_name")
        )
        precip_values = lit(sorted(set(map(float, precip_mm)))).cast("array<double>")
        scenarios = with_features(
            service_hours.withColumn("total_daily_precip", explode(precip_values)),
            areas,
        )
        keep_cols = [*SERVICE_HOUR_KEY, "total_daily_precip", "n_rows"]
        sorted_predictions = array_sort(array(*PREDICTION_COLUMNS))
        quantiles = (
            sorted_predictions[index].alias(f"q{percentile}")
            for index, percentile in enumerate(PERCENTILES)
        )
        return self.predict(scenarios, keep_cols).select(*keep_cols, *quantiles)
