"""Test top-k search with the threshold algorithm against brute-force scoring."""

import math
from operator import mul

import numpy as np
import pytest

from stopwise.llm.top_k import (
    ShardedIndex,
    quantise_vectors,
    threshold_search,
    top_k_inner_products,
)
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(items: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def quantise_valid_rows(rows: list[tuple]) -> list[tuple]:
        return [
            (vec_id, [math.floor(64 * x) for x in vector])
            for vec_id, vector in rows
            if None not in (vec_id, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    results = []
    candidates = quantise_valid_rows(items)
    for query_id, query in quantise_valid_rows(queries):
        scores = sorted(
            (-sum(map(mul, query, item)), item_id)
            for item_id, item in candidates
            if item_id != query_id
        )
        results += [
            (query_id, rank, item_id, -score)
            for rank, (score, item_id) in enumerate(scores[:k], start=1)
        ]
    return sorted(results)


def search(spark, items, queries, k, **options):
    dfs = (
        with_conflicting_columns(create_literal_df(spark, rows, SCHEMA))
        for rows in (items, queries)
    )
    return top_k_inner_products(*dfs, k=k, **options)


def test_threshold_search_terminates_early():
    rng = np.random.default_rng(1)
    items = np.floor(rng.normal(0, 500, (50_000, 3)))
    queries = np.floor(rng.normal(0, 9, (5, 3)))
    query_indices, _, scores, num_scored = threshold_search(
        items, np.arange(50_000), queries, np.full(5, -1), k=10
    )
    assert num_scored < 0.25 * 5 * 50_000
    for i, query in enumerate(queries):
        assert sorted(scores[query_indices == i]) == sorted(items @ query)[-10:]


@pytest.mark.parametrize(("dimensions", "values"), [(2, 2), (3, 50), (40, 10)])
def test_sharded_search_matches_brute_force_with_ties(spark, dimensions, values):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-values, values + 1, (1500, dimensions)) / 64
    items = list(zip(rng.permutation(1500).tolist(), vectors.tolist(), strict=True))
    result_df = search(
        spark, items, items[:40], 5, items_per_shard=400, queries_per_block=15
    )
    assert not [
        node
        for node in ("Cartesian", "Broadcast")
        if node in get_physical_plan(result_df)
    ]
    assert sorted(map(tuple, result_df.collect())) == brute_force(items, items[:40], 5)


def test_low_dimensional_search_prunes_most_shards_and_stays_exact(spark):
    items = list(enumerate(np.random.default_rng(3).normal(0, 9, (40_000, 2)).tolist()))
    vectors_df, queries_df = (
        quantise_vectors(
            create_literal_df(spark, rows, SCHEMA), "vec_id", "embedding", 64
        )
        for rows in (items, items[:10])
    )
    assert (
        ShardedIndex(vectors_df, items_per_shard=1000).visits(queries_df, k=3).count()
        < 0.3 * 10 * 40
    )
    result_df = search(spark, items, items[:10], 3, items_per_shard=1000)
    assert sorted(map(tuple, result_df.collect())) == brute_force(items, items[:10], 3)


def test_search_is_exact_when_shard_bounds_span_multiple_pages(spark):
    items = list(enumerate(np.random.default_rng(4).normal(0, 1, (300, 3)).tolist()))
    result_df = search(
        spark, items, items[:50], 2, items_per_shard=20, queries_per_block=7
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(items, items[:50], 2)


def test_handles_edge_case_vectors(spark):
    items = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
        (None, [1.0, 1.0]),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [-0.001, 0.5]),
        (7, [-0.001, 0.5]),
        (8, [1.0]),
        (9, [0.3, 0.2, 0.1]),
        (10, [3e7 + 0.02, 1.0]),
        (-20, [3e7 + 0.05, 1.02]),
    ]
    assert sorted(map(tuple, search(spark, items, items, 20).collect())) == brute_force(
        items, items, 20
    )
    overflow_items = [(1, [1e300]), (2, [-1e300])]
    assert [
        row.score for row in search(spark, overflow_items, overflow_items, 1).collect()
    ] == [-(2**63)] * 2


def test_handles_empty_items_or_queries(spark):
    assert (
        search(spark, [], [(1, [1.0])], 3).count()
        == search(spark, [(1, [1.0])], [], 3).count()
        == 0
    )
