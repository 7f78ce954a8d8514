"""Tests for least squares, clustering, encodings and metrics on datasets small enough to verify by hand."""

import random
from itertools import product

import numpy as np
import pytest
from stopwise.operators.clustering import WeightedPositions, find_elbow
from stopwise.sources.literal import create_literal_df

SAMPLES_SCHEMA = "key string, tick int, a double, b double, c double, y double"


def make_samples(key: str, x: np.ndarray, y: np.ndarray) -> list[tuple]:
    return [
        (key, tick, *row) for tick, row in enumerate(np.column_stack([x, y]).tolist())
    ]


def test_find_elbow_detects_elbow_and_breaks_ties_by_smallest_k():
    assert find_elbow({2: 100, 3: 60, 4: 10, 5: 8, 6: 7}) == 4
    assert find_elbow({2: 30, 3: 20, 4: 10}) == 2
    assert find_elbow({2: 5}) == 2


def test_cluster_ids_are_ordered_by_weighted_centroid(spark):
    df = create_literal_df(
        spark, [(100.0, 1), (104.0, 3), (0.0, 1), (0.0, 1), (3.0, 1)], "x double, n int"
    )
    positions = WeightedPositions(df, ["x"], weight="n")
    assignments = positions.grouped(positions.fit([2], seed=42)[0]).collect()
    assert sorted(assignments) == [
        (0, 0, [1]),
        (3, 0, [1]),
        (100, 1, [103]),
        (104, 1, [103]),
    ]


SCORES_SCHEMA = "score double, label int"
