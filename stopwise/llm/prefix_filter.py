"""Exact prefix filtering for similarity joins on bags (based on Xiao et al. 2008, "PPJoin").

Shingles are sorted in a global order. The overlap of two bags is bounded by the size of either suffix
starting at their first common shingle, so similar bags must share a shingle in their prefixes. Sorting
rare shingles first keeps passages shared by many documents out of the prefixes. Any order is correct;
ordering by frequency only improves selectivity.

Variants of the same template share prefix shingles even when they are below the threshold. Each bag
therefore also has a short parity bitmap in which every shingle flips one bit (Sandes et al. 2020). The
Hamming distance between two bitmaps is a lower bound on the number of differing shingles, which prunes
nearly all such pairs in the join condition, before they are emitted as rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    when,
)

from stopwise.llm.texts import (
    Bags,
    to_list_array,
    group_indices,
    apply_text_udf,
    ranks_within_groups,
    mix64,
    to_struct_array,
)
from stopwise.operators.joins import join_splittable
from stopwise.sources.scratch import materialize

BagBuilder = Callable[[pa.Array], Bags]

# Shingles are counted in a fixed-size table (8 MiB). Hash collisions can overcount but never undercount.
_NUM_COUNTERS = 1 << 21
_TOLERANCE = 1e-6

_PARITY_WORDS = 32


def find_cross_cluster_pairs(
    docs: DataFrame, build_bags: BagBuilder, threshold: float
) -> DataFrame:
    """Return candidate key pairs (`one`, `other`), including every cross-cluster pair that meets `threshold`.

    `docs` must have the columns `key`, `root` and `text`. Documents are joined to per-cluster aggregates
    first, and to individual members only if the bounds allow a match, so pairs within a cluster are
    never generated.
    """
    docs = docs.repartition("key")
    signatures = materialize(
        _build_prefix_signatures(
            docs, build_bags, threshold, _count_document_frequencies(docs, build_bags)
        ),
        "prefixes",
    )
    prefixes = signatures.select("key", "root", inline("prefix"))
    shingles = prefixes.groupBy("shingle").agg(
        (F.min("root") != F.max("root")).alias("contested")
    )
    prefixes = join_splittable(
        prefixes, shingles.where("contested"), ["shingle"], "left_semi"
    )
    prefixes = materialize(
        prefixes.join(signatures.select("key", "parity"), "key"), "contested"
    )
    # The smaller bag in a pair must be able to match a bag of at least its own size.
    smaller_side = prefixes.where("reach >= size").select(
        "shingle",
        *(
            col(name).alias(f"other_{name}")
            for name in prefixes.drop("shingle").columns
        ),
    )
    cluster_bounds = smaller_side.groupBy("shingle", "other_root").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("most_reach"),
        when(count("*") == 1, any_value("other_parity")).alias("only_parity"),
    )

    def passes_bitmap_filter(size_col: str, parity_col: str) -> Column:
        hamming_sql = " + ".join(
            f"bit_count(parity[{i}] ^ {parity_col}[{i}])" for i in range(_PARITY_WORDS)
        )
        max_distance = (col("size") + col(size_col)) * (
            (1 - threshold) / (1 + threshold)
        )
        return isnull(parity_col) | (expr(hamming_sql) <= max_distance + _TOLERANCE)

    return (
        join_splittable(prefixes, cluster_bounds, ["shingle"])
        .where(
            "root != other_root AND least_size <= least(size, reach) AND size <= most_reach"
        )
        .where(passes_bitmap_filter("least_size", "only_parity"))
        .join(smaller_side, ["shingle", "other_root"])
        .where("other_size <= least(size, reach) AND size <= other_reach")
        .where(passes_bitmap_filter("other_size", "other_parity"))
        .select(
            least("key", "other_key").alias("one"),
            greatest("key", "other_key").alias("other"),
        )
        .distinct()
    )


def _count_document_frequencies(docs: DataFrame, build_bags: BagBuilder) -> np.ndarray:
    """Return the summed document frequency of the shingles hashed to each counter, with counts of 1 set to 0."""

    def compute_counter_indices(texts: pa.Array) -> pa.Array:
        bags = build_bags(texts)
        return to_list_array(bags.elements % _NUM_COUNTERS, bags.owners, len(texts))

    counts = (
        docs.select(
            apply_text_udf(compute_counter_indices, "array<int>", col("text")).alias(
                "counters"
            )
        )
        .select(explode("counters").alias("counter"))
        .groupBy("counter")
        .agg(count("*").cast("float").alias("n"))
        .where("n > 1")
        .toArrow()
    )
    frequencies = np.zeros(_NUM_COUNTERS, np.float32)
    frequencies[counts["counter"].to_numpy()] = counts["n"].to_numpy()
    return frequencies


def _build_prefix_signatures(
    docs: DataFrame, build_bags: BagBuilder, threshold: float, frequencies: np.ndarray
) -> DataFrame:
    """Return each document's `parity` bitmap and `prefix` shingles.

    A prefix entry's `reach` is the size of the largest bag that can still meet the threshold if that
    shingle is the first one they share.
    """

    def compute_prefixes(texts: pa.Array) -> pa.Array:
        bags = build_bags(texts)
        text_indices = bags.owners
        doc_freqs = frequencies[bags.elements % _NUM_COUNTERS]
        order = np.lexsort((doc_freqs, text_indices))
        weights = bags.weights[order]
        sizes = bags.sizes[text_indices]
        suffix_sizes = (
            np.cumsum(bags.sizes)[text_indices] - np.cumsum(weights) + weights
        )
        in_prefix = (suffix_sizes >= threshold * sizes - _TOLERANCE) & (
            doc_freqs[order] > 0
        )
        entries = to_struct_array(
            shingle=bags.elements[order[in_prefix]].view(np.int64),
            size=sizes[in_prefix],
            reach=np.floor(
                suffix_sizes[in_prefix] * (1 + 1 / threshold)
                - sizes[in_prefix]
                + _TOLERANCE
            ),
        )
        return to_struct_array(
            prefix=to_list_array(entries, text_indices[in_prefix], len(texts)),
            parity=_compute_parity_bitmaps(bags),
        )

    prefix_schema = "array<struct<shingle: bigint, size: bigint, reach: bigint>>"
    signature = apply_text_udf(
        compute_prefixes,
        f"struct<prefix: {prefix_schema}, parity: array<bigint>>",
        col("text"),
    )
    return docs.select("key", "root", signature.alias("found")).select(
        "key", "root", "found.*"
    )


def _compute_parity_bitmaps(bags: Bags) -> pa.Array:
    """Return a bitmap of `_PARITY_WORDS` 64-bit words per bag, hashing each shingle occurrence separately."""
    hashes = mix64(
        np.repeat(bags.elements, bags.weights)
        + ranks_within_groups(bags.weights).view(np.uint64)
    )
    bit_indices = hashes % (64 * _PARITY_WORDS)
    bitmaps = np.zeros((len(bags.sizes), _PARITY_WORDS), np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        (group_indices(bags.sizes), bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63),
    )
    return pa.FixedSizeListArray.from_arrays(
        bitmaps.view(np.int64).ravel(), _PARITY_WORDS
    )
