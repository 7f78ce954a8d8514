"""Shared training utilities: the train/holdout split and gradient-boosted tree fitting."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, floor, hour, lit

from stopwise.defaults import SEED
from stopwise.functions.stats import stable_uniform
from stopwise.operators import dense_trees
from stopwise.operators.boosting import Ensemble
from stopwise.operators.encoding import TargetEncoding
from stopwise.sources import scratch

HOLDOUT_FRACTION = 0.2

# Identifies an arrival. Splitting on this key keeps an arrival's duplicates and its rows for different
# weather sites in the same split, so training delays cannot leak into the holdout set.
ARRIVAL_KEY = ("operating_day", "trip_id", "bpuic", "arr_time")

# Columns of the modelling table that are returned alongside predictions.
SCORED_ARRIVAL_COLUMNS = (
    "operating_day",
    "trip_id",
    "bpuic",
    "site",
    "arr_time",
    "arr_delay_sec",
)

# Range of scheduled arrival hours covered by the daytime models.
DAYTIME_HOURS = (7, 20)

# Identifies a run's call at a stop. A row's target encoding excludes the targets of all rows with its key.
CALL_KEY = ("operating_day", "trip_id", "bpuic")

# Categorical columns with at most 24 distinct values, regardless of data size.
FIXED_DOMAIN_CATEGORIES = ("dow", "hour", "rained")

# Training time and memory scale with the cell count: rows times stored features per row.
_MIN_CELLS_PER_TASK = 500_000
_MAX_CELLS_PER_TASK = 50_000_000

# Spark ML is cheaper per tree level and block-based training is cheaper per row, so switch at this row count.
BLOCKED_MIN_ROWS_CONF = "spark.stopwise.boosting.blockedFromRows"
BLOCKED_MIN_ROWS = 5_000_000


def held_out(first_day: date | None = None, seed: int = SEED) -> Column:
    """Flag a deterministic 20% sample of arrivals as holdout, or all arrivals from `first_day` on if given."""
    if first_day is not None:
        return col("operating_day") >= first_day
    return stable_uniform(ARRIVAL_KEY, seed) < HOLDOUT_FRACTION


def assign_fold(num_folds: int, seed: int = SEED) -> Column:
    """Assign each arrival a deterministic, zero-based random fold, independent of `held_out`."""
    return floor(stable_uniform(ARRIVAL_KEY, seed + 1) * num_folds).cast("int")


def with_hour_and_wet(delays: DataFrame, time_col: str = "arr_time") -> DataFrame:
    """Add the scheduled `hour` and a `wet` flag for days with any precipitation."""
    return delays.withColumns(
        {"hour": hour(time_col), "wet": col("total_daily_precip") > 0}
    )


@contextmanager
def laid_out_for_fitting(
    rows: DataFrame, cells: int, concurrent_fits: int = 1
) -> Iterator[DataFrame]:
    """Repartition `rows` according to the `cells` count and cache them for the duration of the context.

    Training runs hundreds of short jobs, so the overhead of underused tasks outweighs their benefit.
    """
    sc = rows.sparkSession.sparkContext
    scratch.enable_checkpoints(rows.sparkSession)
    cores_per_fit = math.ceil(sc.defaultParallelism / concurrent_fits)
    useful_parallelism = min(cores_per_fit, math.ceil(cells / _MIN_CELLS_PER_TASK))
    num_partitions = max(useful_parallelism, math.ceil(cells / _MAX_CELLS_PER_TASK), 1)
    cached_df = rows.repartition(num_partitions).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for gradient-boosted trees that predict `target` from the `features` vector."""

    classify: bool
    trees: int
    depth: int
    step: float = 0.1
    row_share: float = 1.0

    def fit(self, train_df: DataFrame) -> Transformer | None:
        """Fit and return a model, or return None if the training set is empty."""
        examples = train_df.select("features", "target")
        with laid_out_for_fitting(examples, count_feature_cells(examples)) as rows:
            return self.fit_in_place(rows)

    def suits_blocks(self, train_df: DataFrame) -> bool:
        """Return whether `fit_in_blocks` applies: there are enough rows and subsampling is disabled."""
        min_rows = int(
            train_df.sparkSession.conf.get(BLOCKED_MIN_ROWS_CONF, str(BLOCKED_MIN_ROWS))
        )
        return self.row_share == 1 and train_df.count() >= max(min_rows, 1)

    def fit_in_blocks(self, train_df: DataFrame) -> Ensemble:
        """Fit the same trees as `fit` on a materialized table with the features in the `numbers` array."""
        return dense_trees.fit(
            train_df, self.classify, self.trees, self.depth, self.step
        )

    def fit_in_place(self, rows: DataFrame) -> Transformer | None:
        """Like `fit`, but for some or all of the rows already cached by `laid_out_for_fitting`."""
        if rows.isEmpty():
            return None
        estimator = (GBTClassifier if self.classify else GBTRegressor)(
            labelCol="target",
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.step,
            subsamplingRate=self.row_share,
            seed=SEED,
        )
        return estimator.fit(rows)

    def score(
        self, model: Transformer | None, rows: DataFrame, output_col: str
    ) -> DataFrame:
        """Add the predicted value or positive-class probability as `output_col`, or 0 if `model` is None."""
        if model is None:
            return rows.withColumn(output_col, lit(0.0))
        prediction = (
            vector_to_array(col("probability"))[1]
            if self.classify
            else col("prediction")
        )
        return model.transform(rows).select(*rows.columns, prediction.alias(output_col))


def count_feature_cells(examples: DataFrame) -> int:
    """Return rows times features, since Spark's trees bin every feature of every row, even in sparse vectors."""
    first_row = examples.select("features").first()
    return examples.count() * first_row.features.size if first_row else 0


@dataclass(frozen=True)
class TreeModel:
    """Gradient-boosted trees on raw feature columns, with target encoding applied to `categories`."""

    boosting: BoostingConfig
    categories: Sequence[str]
    numbers: Sequence[str]

    def fit_and_score(
        self, rows: DataFrame, target: Column, is_training: Column, output_col: str
    ) -> DataFrame:
        """Fit `target` on the training rows of a materialized table, then score all rows into `output_col`."""
        labelled_df = rows.withColumn("target", target.cast("double"))
        train_df = labelled_df.where(is_training)
        encoding = TargetEncoding.fit(
            train_df, self.categories, "target", CALL_KEY, FIXED_DOMAIN_CATEGORIES
        )
        features = array(
            *(
                col(column).cast("double")
                for column in (*encoding.columns, *self.numbers)
            )
        )
        encoded_df = scratch.materialize(encoding.apply(labelled_df), "encoded")
        if self.boosting.suits_blocks(encoded_df.where(is_training)):
            array_df = encoded_df.withColumn("numbers", features)
            ensemble = self.boosting.fit_in_blocks(array_df.where(is_training))
            return dense_trees.score(ensemble, array_df, output_col).select(
                *rows.columns, output_col
            )
        vector_df = encoded_df.withColumn("features", array_to_vector(features))
        model = self.boosting.fit(vector_df.where(is_training))
        return self.boosting.score(model, vector_df, output_col).select(
            *rows.columns, output_col
        )
