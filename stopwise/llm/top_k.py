"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor 2001).

Nearby items are grouped into shards of bounded size, and a shard's per-dimension min and max give an upper
bound on a query's score in that shard. Each query first searches a small sample of all items. Its k-th best
score there is a lower bound (`floor`) for its results, so shards whose upper bound is below it are pruned.

Shards are never replicated: each goes to one task, which streams its queries in blocks. Nothing is
broadcast, so both sides may be of any size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_get,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stopwise.operators.ordered import with_global_row_number
from stopwise.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Shared by items, sampled items and shard bounds. A bounds vector holds the maxima, then the minima.
_VECTOR_SCHEMA = pa.schema(
    {"id": pa.int64(), "vector": pa.list_(pa.int64()), "shard": pa.int64()}
)
_ROUTED_QUERY_SCHEMA = pa.schema(
    [*_VECTOR_SCHEMA, ("serial", pa.int64()), ("floor", pa.int64())]
)
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["serial", "query_id", "id", "score"], pa.int64())
)
_INT64_INFO = np.iinfo(np.int64)

# Components per shard (32 MiB as doubles), and the fraction of that used for the sample or a page of bounds.
_VALUES_PER_SHARD = 1 << 22
_SAMPLE_FRACTION = 1 / 8

# Maximum number of entries read across all sorted lists between two checks of the bound.
_ENTRIES_PER_STEP = 2048

# Items are range-partitioned into shards along a Z-order curve of this many bits over the leading dimensions.
_CURVE_BITS, _CURVE_DIMENSIONS = 36, 12


def top_k_inner_products(
    items: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: float = 64,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    items_per_shard: int | None = None,
    queries_per_block: int = 2048,
) -> DataFrame:
    """Return the top `k` items for each query, excluding items with the query's own id.

    The output columns are query_id, rank (1-based), the item's id and score. Components are quantised to
    floor(scale * x), and the score is their exact integer inner product; both are clamped to the range of
    a long. Ties are broken by the smaller id. With fewer than `k` items, all are returned. If either input
    is empty, so is the result.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Duplicate items can occupy several ranks, and duplicate queries each get their own results.
    """
    index = ShardedIndex(
        quantise_vectors(items, vec_id, vector, scale), items_per_shard
    )
    routed = index.visits(
        quantise_vectors(queries, vec_id, vector, scale), k, queries_per_block
    )
    candidates = _cogroup_in_blocks(
        index.items,
        routed,
        "shard",
        queries_per_block,
        partial(_search_shard, k=k),
        _RESULT_SCHEMA,
    )
    rank = row_number().over(Window.partitionBy("serial").orderBy(desc("score"), "id"))
    ranked = candidates.withColumn("rank", rank).where(col("rank") <= k)
    return ranked.select("query_id", "rank", col("id").alias(vec_id), "score")


class ShardedIndex:
    """An index over the output of `quantise_vectors`. `items` holds each vector with its `shard`.

    Unless `items_per_shard` is given, shards are as large as a task can hold, but small enough to give
    about one per core.
    """

    def __init__(self, vectors: DataFrame, items_per_shard: int | None = None):
        magnitude = array_max(transform("vector", lambda x: F.abs(x.cast("double"))))
        vectors, metrics = materialize_with_metrics(
            vectors,
            "vectors",
            n=F.count("*"),
            dimensions=F.max(size("vector")),
            largest=F.max(magnitude),
        )
        self._cores = vectors.sparkSession.sparkContext.defaultParallelism
        self._dimensions = metrics["dimensions"] or 1
        capacity = items_per_shard or math.ceil(_VALUES_PER_SHARD / self._dimensions)
        shard_size = items_per_shard or min(capacity, metrics["n"] // self._cores + 1)
        self._per_page = math.ceil(capacity * _SAMPLE_FRACTION)
        self._pages = metrics["n"] // shard_size // self._per_page + 1
        self._capacity = capacity
        self._scout_every = max(
            math.ceil(metrics["n"] / self._per_page), round(1 / _SAMPLE_FRACTION)
        )

        with_z_order = vectors.withColumn(
            "place", _z_order(self._dimensions, metrics["largest"] or 0.0)
        )
        numbered = with_global_row_number(with_z_order, ["place", "serial"])
        self._numbered = materialize(
            numbered.select("id", "vector", "position"), "items"
        )
        self.items = self._numbered.selectExpr(
            "id", "vector", f"(position - 1) DIV {shard_size} AS shard"
        )

    def visits(
        self, queries: DataFrame, k: int, queries_per_block: int = 2048
    ) -> DataFrame:
        """Route quantised queries: one row, with the query's `floor`, per `shard` that may hold a top-k item.

        Shard bounds are split into pages of limited size. Queries are hashed into buckets, and the item
        sample and every page are replicated to each bucket. The `desk` column is the cogroup key and
        identifies a (page, bucket) pair.
        """
        queries, count = materialize_with_count(queries, "queries")
        num_buckets = (
            max(min(self._cores, count // queries_per_block), count // self._capacity)
            + 1
        )
        compute_bounds = partial(_compute_shard_bounds, dimensions=self._dimensions)
        bounds = self.items.groupBy("shard").applyInArrow(
            lambda group: compute_bounds(group), self.items.schema
        )
        sample = self._numbered.where(col("position") % self._scout_every == 0).drop(
            "position"
        )

        def replicate(
            df: DataFrame, first_key: Column, num_copies: int, step: int = 1
        ) -> DataFrame:
            keys = sequence(first_key, first_key + (num_copies - 1) * step, lit(step))
            return df.withColumn("desk", explode(keys))

        guides = replicate(
            bounds, expr(f"shard DIV {self._per_page}") * num_buckets, num_buckets
        ).unionByName(
            replicate(sample, lit(0), self._pages * num_buckets),
            allowMissingColumns=True,
        )
        keyed_queries = replicate(
            queries,
            pmod(F.hash("serial"), lit(num_buckets)),
            self._pages,
            step=num_buckets,
        )
        return _cogroup_in_blocks(
            guides,
            keyed_queries,
            "desk",
            queries_per_block,
            partial(_route_queries, k=k),
            _ROUTED_QUERY_SCHEMA,
        )


def threshold_search(
    items: np.ndarray,
    item_ids: np.ndarray,
    queries: np.ndarray,
    query_ids: np.ndarray,
    k: int,
    min_scores: np.ndarray | None = None,
    asc_order: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the query rows, item rows and scores of each query's top `k`, and the number of pairs scored.

    Items are sorted along every dimension. Each list is scanned in descending order for a positive query
    component and in ascending order for a negative one, and an item seen in any list is scored in full.
    The values at the current depth give an upper bound on the score of any unseen item, so a query stops
    once its k-th best score or its `min_scores` cutoff exceeds that bound. Results below the cutoff are
    dropped. All queries scan the lists in lockstep, and ties are broken by the earlier row. `asc_order`
    is an optional precomputed argsort of `items` along axis 0.
    """
    n, dimensions = items.shape
    asc_order = np.argsort(items, axis=0) if asc_order is None else asc_order
    min_scores = np.full(len(queries), -np.inf) if min_scores is None else min_scores
    desc_order = asc_order[::-1]
    columns = np.arange(dimensions)
    # Encode each result as score * n - row, so that one number orders by score and then by row.
    top_k = np.full((len(queries), k), -np.inf, items.dtype)
    active = np.arange(len(queries))
    unseen = np.ones(n, bool)
    depth = num_scored = 0
    while len(active) and unseen.any():
        active_queries = queries[active]
        step = min(
            max(depth, 1), max(_ENTRIES_PER_STEP // (2 * dimensions), 1), n - depth
        )
        from_top = desc_order[depth : depth + step, (active_queries >= 0).any(axis=0)]
        from_bottom = asc_order[depth : depth + step, (active_queries < 0).any(axis=0)]
        candidates = np.union1d(from_top, from_bottom)
        candidates = candidates[unseen[candidates]]
        unseen[candidates] = False
        depth = depth + step
        num_scored = num_scored + len(active) * len(candidates)

        results = active_queries @ items[candidates].T * n - candidates.astype(
            items.dtype
        )
        results[query_ids[active, None] == item_ids[candidates]] = -np.inf
        top_k[active] = np.partition(np.hstack([top_k[active], results]), -k, axis=1)[
            :, -k:
        ]
        highest = items[desc_order[depth - 1], columns]
        lowest = items[asc_order[depth - 1], columns]
        bounds = np.maximum(active_queries * highest, active_queries * lowest).sum(
            axis=1
        )
        active = active[
            (top_k[active, 0] <= bounds * n) & (min_scores[active] <= bounds)
        ]

    query_rows, slots = np.nonzero(top_k > ((min_scores - 1) * n)[:, None])
    results = top_k[query_rows, slots]
    item_rows = -results % n
    return (
        query_rows,
        item_rows.astype(np.int64),
        (results + item_rows) // n,
        num_scored,
    )


def quantise_vectors(
    df: DataFrame, vec_id: str, vector: str, scale: float
) -> DataFrame:
    """Drop invalid rows and return a unique `serial`, the `id` and the quantised integer `vector`."""
    components = df[vector].cast("array<double>")
    is_valid = df[vec_id].isNotNull() & forall(
        components, lambda x: F.abs(x) < math.inf
    )
    return df.where(is_valid).select(
        monotonically_increasing_id().alias("serial"),
        df[vec_id].cast("bigint").alias("id"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
    )


def _z_order(dimensions: int, max_abs: float) -> Column:
    """Compute a Z-order key by interleaving the bits of the leading components, most significant first."""
    num_axes = min(dimensions, _CURVE_DIMENSIONS)
    bits = _CURVE_BITS // num_axes
    components = (coalesce(get("vector", axis), lit(0)) for axis in range(num_axes))
    cells = [floor((x + max_abs) / (2 * max_abs + 1) * (1 << bits)) for x in components]
    digits = (
        bit_get(cell, lit(bit)) for bit in reversed(range(bits)) for cell in cells
    )
    return reduce(lambda acc, digit: 2 * acc + digit, digits, lit(0).cast("bigint"))


def _cogroup_in_blocks(
    build_df: DataFrame,
    probe_df: DataFrame,
    key_col: str,
    block_rows: int,
    func: Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup by `key_col`, passing `func` each key's build side as one table and its probe side in blocks."""

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bool, pa.Table]]:
        for batch in batches:
            group_ids = 2 * batch[key_col].to_numpy() + batch["visits"].to_numpy()
            starts = np.union1d(
                np.flatnonzero(np.diff(group_ids)) + 1,
                np.arange(0, len(batch), block_rows),
            )
            for start, end in pairwise([*starts, len(batch)]):
                yield *divmod(group_ids[start], 2), pa.table(batch[start:end])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, key_group in groupby(split_batches(batches), itemgetter(0)):
            build_table = None
            for is_probe, parts in groupby(key_group, itemgetter(1)):
                blocks = map(itemgetter(2), parts)
                if not is_probe:
                    build_table = pa.concat_tables(blocks)
                elif build_table:
                    for result in func(build_table, blocks):
                        yield from result.cast(schema).to_batches()

    combined = build_df.withColumn("visits", lit(0)).unionByName(
        probe_df.withColumn("visits", lit(1)), allowMissingColumns=True
    )
    build_side_first = combined.repartition(key_col).sortWithinPartitions(
        key_col, "visits"
    )
    return build_side_first.mapInArrow(process_partition, from_arrow_schema(schema))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int | None = None) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded to the longest, or padded or truncated to `dimensions`."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), max(lengths.max(initial=1), dimensions or 1)), np.int64
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _cast_for_exact_products(
    items: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64 for speed if results stay exact (below 2^53), otherwise to Python integers."""
    max_product = math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in (items, queries)
    )
    dtype = np.float64 if (max_product + 1) * items.size < 1 << 53 else object
    return items.astype(dtype), queries.astype(dtype)


class _SortedLists:
    """Items ordered by id, with per-dimension sort orders computed once and reused across query blocks."""

    def __init__(self, items: pa.Table):
        items = items.sort_by("id")
        self.ids = items["id"].to_numpy()
        self._items = _to_matrix(items["vector"])
        self._rising = np.argsort(self._items, axis=0)

    def best(
        self, block: pa.Table, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top-k query rows, item ids and scores. The int64 minimum in `min_scores` means no cutoff."""
        items, queries = _cast_for_exact_products(
            self._items, _to_matrix(block["vector"], self._items.shape[1])
        )
        min_scores = np.where(
            min_scores == _INT64_INFO.min, -np.inf, min_scores.astype(items.dtype)
        )
        query_rows, item_rows, scores, _ = threshold_search(
            items,
            self.ids,
            queries,
            block["id"].to_numpy(),
            k,
            min_scores,
            self._rising,
        )
        return (
            query_rows,
            self.ids[item_rows],
            scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64),
        )


def _compute_shard_bounds(shard: pa.Table, dimensions: int) -> pa.Table:
    items = _to_matrix(shard["vector"], dimensions)
    bounds = np.append(items.max(axis=0), items.min(axis=0))
    return pa.table([[None], [bounds], shard["shard"][:1]], schema=_VECTOR_SCHEMA)


def _route_queries(
    guides: pa.Table, blocks: Iterator[pa.Table], k: int
) -> Iterator[pa.Table]:
    page = guides.filter(guides["shard"].is_valid())
    sample = guides.filter(guides["shard"].is_null())
    bounds = _to_matrix(page["vector"])
    sorted_lists = _SortedLists(sample)
    for block in blocks if page else []:
        min_scores = np.full(len(block), _INT64_INFO.min)
        if sample:
            hit_rows, _, scores = sorted_lists.best(block, k, min_scores)
            has_k_hits = np.bincount(hit_rows, minlength=len(block)) == k
            min_scores[has_k_hits] = (
                scores[has_k_hits[hit_rows]].reshape(-1, k).min(axis=1)
            )
        queries = _to_matrix(block["vector"], bounds.shape[1] // 2)
        extrema, sign_split = _cast_for_exact_products(
            bounds, np.hstack([queries.clip(min=0), queries.clip(max=0)])
        )
        query_rows, shard_rows = np.nonzero(
            (sign_split @ extrema.T).clip(min=_INT64_INFO.min) >= min_scores[:, None]
        )
        num_chunks = 1 + queries.shape[1] * len(query_rows) // _VALUES_PER_SHARD
        for chunk in np.array_split(np.arange(len(query_rows)), num_chunks):
            routed = block.take(query_rows[chunk])
            columns = [
                routed["id"],
                routed["vector"],
                page["shard"].take(shard_rows[chunk]),
                routed["serial"],
            ]
            yield pa.table(
                [*columns, min_scores[query_rows[chunk]]], _ROUTED_QUERY_SCHEMA.names
            )


def _search_shard(
    shard: pa.Table, blocks: Iterator[pa.Table], k: int
) -> Iterator[pa.Table]:
    sorted_lists = _SortedLists(shard)
    for block in blocks:
        query_rows, *hits = sorted_lists.best(block, k, block["floor"].to_numpy())
        yield pa.table(
            [block["serial"].take(query_rows), block["id"].take(query_rows), *hits],
            _RESULT_SCHEMA.names,
        )
