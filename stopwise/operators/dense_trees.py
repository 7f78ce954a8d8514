"""Spark ML-style gradient-boosted trees, trained on blocks of rows.

Spark ML keeps several objects per row in memory and visits them for every level of every tree. This module
uses `boosting` with the same losses, learning rates, gains and binning rules at about 20 bytes per row. The
only difference is that bin boundaries come from the quantiles of all rows, not a random sample of 10,000.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from stopwise.operators.boosting import (
    MAX_UNSHUFFLED_CELLS_CONF,
    Ensemble,
    FitSpec,
    train_ensembles,
)
from stopwise.operators.histograms import BINS
from stopwise.operators.losses import LogisticSlope, SquaredSlope
from stopwise.session import rebind_to_session, with_settings

_NUM_QUANTILES = 4096

# Starting from a score of 0, a gradient step of 0.5 makes the first tree fit the targets directly.
_INITIAL_LEARNING_RATE = 0.5

# Every block has nearly every cell, so over hundreds of passes even small histograms would burden the driver.
_MAX_UNSHUFFLED_CELLS = 1 << 15


def fit(
    examples: DataFrame, classify: bool, trees: int, depth: int, learning_rate: float
) -> Ensemble:
    """Train a model to predict `target` from the `numbers` array of a non-empty, materialized table."""
    spark = examples.sparkSession
    max_cells = spark.conf.get(MAX_UNSHUFFLED_CELLS_CONF, str(_MAX_UNSHUFFLED_CELLS))
    train_df = rebind_to_session(
        with_settings(spark, {MAX_UNSHUFFLED_CELLS_CONF: max_cells}),
        examples.select("numbers", "target"),
    )
    probabilities = ", ".join(
        f"{(rank + 0.5) / _NUM_QUANTILES}D" for rank in range(_NUM_QUANTILES)
    )
    feature_indices = range(len(train_df.first().numbers))
    quantiles_df = train_df.selectExpr(
        *(
            f"percentile_approx(numbers[{i}], array({probabilities}))"
            for i in feature_indices
        )
    )
    cuts = [_cuts(values or []) for values in quantiles_df.first()]
    loss = LogisticSlope() if classify else SquaredSlope()
    return train_ensembles(
        _with_empty_indicators(train_df),
        [],
        [FitSpec(loss, depth)],
        trees,
        learning_rate,
        _INITIAL_LEARNING_RATE,
        cuts,
    )[0]


def score(model: Ensemble, rows: DataFrame, name: str) -> DataFrame:
    """Add a column `name` with the model's prediction from each row's `numbers`."""
    return _with_empty_indicators(rows).select(
        *rows.columns, model.predict().alias(name)
    )


def _with_empty_indicators(rows: DataFrame) -> DataFrame:
    return rows.withColumn("indicators", array().cast("array<int>"))


def _cuts(quantiles: Sequence[float]) -> list[float]:
    """Return the midpoints between distinct values as bin boundaries.

    If there are `BINS` or more, keep those that best approximate equal-frequency bins.
    """
    values, counts = np.unique(quantiles, return_counts=True)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    cumulative_counts = np.cumsum(counts)
    if len(midpoints) < BINS:
        return midpoints
    cuts = []
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts[:-1], cumulative_counts[1:], strict=True
    ):
        target_count = (len(cuts) + 1) * len(quantiles) / BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            cuts.append(midpoint)
    return cuts
