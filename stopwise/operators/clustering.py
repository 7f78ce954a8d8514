"""Reproducible weighted k-means, with k selected by the elbow method."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import pairwise

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, get, lit

from stopwise.session import run_concurrently
from stopwise.sources import scratch

_POSITIONS_PER_TASK = 100_000
_MAX_ITERATIONS = 500
_SEEDING_STEPS = 4
_FEWEST_STARTS, _MOST_STARTS = 3, 40


class WeightedPositions:
    """The distinct points of a DataFrame, each with its total `weight`, prepared for k-means."""

    def __init__(
        self, df: DataFrame, feature_cols: Sequence[str], weight: str | None = None
    ):
        self._axes = list(feature_cols)
        total_weight = F.sum(weight or lit(1)).cast("double").alias("weight")
        points_df, metrics = scratch.materialize_with_metrics(
            df.groupBy(*feature_cols).agg(total_weight), "positions", count=count("*")
        )
        self.count = metrics["count"]
        # Initialization samples per partition, so a seed is only reproducible with fixed partitioning and order.
        num_partitions = max(1, math.ceil(self.count / _POSITIONS_PER_TASK))
        partitioned_df = points_df.repartition(
            num_partitions, *feature_cols
        ).sortWithinPartitions(*feature_cols)
        self._points = VectorAssembler(
            inputCols=self._axes, outputCol="features"
        ).transform(partitioned_df)

    def fit(self, k_values: Iterable[int], seed: int) -> list[KMeansModel]:
        """Fit one model per k, iterating until the cluster assignments converge."""
        estimator = partial(
            KMeans,
            seed=seed,
            weightCol="weight",
            predictionCol="group",
            initSteps=_SEEDING_STEPS,
            maxIter=_MAX_ITERATIONS,
            tol=1e-12,
        )
        points_df = self._points.persist()
        try:
            fit_jobs = [partial(estimator(k=k).fit, points_df) for k in k_values]
            return run_concurrently(points_df.sparkSession, fit_jobs)
        finally:
            points_df.unpersist()

    def fit_best(self, k_values: Sequence[int], seed: int) -> dict[int, KMeansModel]:
        """Return the best of several restarts, seeded from `seed`, for each of the ascending `k_values`.

        A single run often converges to a local minimum. A model that is no better than one with fewer
        clusters must have done so, and gets additional restarts.
        """
        best_models = {}
        costs = {}
        pending = list(k_values)
        for attempt in range(_MOST_STARTS):
            for k, model in zip(
                pending, self.fit(pending, seed + attempt), strict=True
            ):
                if (cost := model.summary.trainingCost) < costs.get(k, math.inf):
                    best_models[k], costs[k] = model, cost
            if attempt + 1 >= _FEWEST_STARTS:
                pending = [
                    k
                    for previous_k, k in pairwise(k_values)
                    if costs[k] >= costs[previous_k]
                ]
            if not pending:
                break
        return best_models

    def grouped(self, model: KMeansModel | None) -> DataFrame:
        """Return each point's cluster (`group`, numbered from 0 by ascending centroid) and `center` array.

        If `model` is None, all points are assigned to one cluster.
        """
        if model is None:
            labelled_df = self._points.withColumn("group", lit(0))
        else:
            labelled_df = model.transform(self._points)
        weighted_means = (
            F.sum(col(name) * col("weight")) / F.sum("weight") for name in self._axes
        )
        centroids = (
            labelled_df.groupBy("group")
            .agg(array(*weighted_means).alias("center"))
            .collect()
        )
        centroids.sort(key=lambda row: row.center)
        labels = lit([row.group for row in centroids]).cast("array<int>")
        centers = lit([row.center for row in centroids]).cast("array<array<double>>")
        cluster_id = (array_position(labels, col("group")) - 1).cast("int")
        return labelled_df.select(
            *self._axes,
            cluster_id.alias("group"),
            get(centers, cluster_id).alias("center"),
        )


def find_elbow(distortions: Mapping[int, float]) -> int:
    """Return the k whose distortion lies farthest below the chord between the curve's endpoints."""
    min_k, max_k = min(distortions), max(distortions)

    def distance_below_chord(k: int) -> float:
        if k in (min_k, max_k):
            return 0.0
        slope = (distortions[max_k] - distortions[min_k]) / (max_k - min_k)
        return distortions[min_k] + slope * (k - min_k) - distortions[k]

    return max(sorted(distortions), key=distance_below_chord)
