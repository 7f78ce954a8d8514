"""Serialize boosted models to a regular table so they can be persisted, queried with SQL and reloaded."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from stopwise.operators.boosting import Ensemble
from stopwise.operators.histograms import Cells, Tree
from stopwise.operators.losses import (
    LogisticSlope,
    LogLoss,
    Loss,
    PinballLoss,
    SquaredSlope,
)
from stopwise.sources.literal import create_literal_df

MODEL_SCHEMA = """model int, loss string, quantile double, start double, cuts array<array<double>>, positions int,
    trees array<struct<
        depth: int, cell: array<int>, width: array<int>, entry: array<int>,
        gain: array<double>, value: array<double>>>"""

_LOSS_CLASSES = {
    "squared": Loss,
    "logistic": LogLoss,
    "pinball": PinballLoss,
    "squared_slope": SquaredSlope,
    "logistic_slope": LogisticSlope,
}
_NODE_FIELDS = ("cell", "width", "entry", "gain", "value")


def serialize_models(spark: SparkSession, models: Sequence[Ensemble]) -> DataFrame:
    """Return one row per model. Row size depends on tree count and depth, not on the training data."""
    loss_names = {loss_class: name for name, loss_class in _LOSS_CLASSES.items()}

    def serialize_tree(tree: Tree) -> dict:
        return {
            "depth": tree.depth,
            **{name: getattr(tree, name).tolist() for name in _NODE_FIELDS},
        }

    def to_row(model_index: int, model: Ensemble) -> tuple:
        cuts = [values.tolist() for values in model.cells.cuts]
        trees = list(map(serialize_tree, model.trees))
        loss = model.loss
        return (
            model_index,
            loss_names[type(loss)],
            loss.quantile,
            model.start,
            cuts,
            model.cells.positions,
            trees,
        )

    return create_literal_df(
        spark,
        [to_row(*indexed_model) for indexed_model in enumerate(models)],
        MODEL_SCHEMA,
    )


def deserialize_models(models_df: DataFrame) -> list[Ensemble]:
    """Restore the models passed to `serialize_models`, in order. Their predictions are bit-identical."""

    def from_row(row: Row) -> Ensemble:
        loss = (
            _LOSS_CLASSES[row.loss]()
            if row.quantile is None
            else _LOSS_CLASSES[row.loss](row.quantile)
        )
        cells = Cells(list(map(np.array, row.cuts)), row.positions)
        return Ensemble(loss, cells, row.start, list(map(_deserialize_tree, row.trees)))

    return [
        from_row(row) for row in sorted(models_df.collect(), key=lambda row: row.model)
    ]


def _deserialize_tree(described: Row) -> Tree:
    tree = Tree(len(described.cell).bit_length() - 1)
    tree.depth = described.depth
    for name in _NODE_FIELDS:
        getattr(tree, name)[:] = described[name]
    return tree
