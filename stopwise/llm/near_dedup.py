"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

1. Compute the BagMinHash LSH bands of each text in one pass, then deduplicate texts with identical bags.
2. Within each LSH bucket, compare members with a single central pivot. Verified edges form clusters.
3. If a bucket still spans several clusters, two members may be similar to each other but not to the
   pivot. These documents go through an exact prefix filter, which generates only cross-cluster pairs
   that can reach the threshold.

This avoids a pairwise blowup on large groups of near-duplicates and on passages shared by many documents,
without capping bucket sizes. Every edge is verified against the bags of the full texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    explode,
    struct,
    to_json,
    xxhash64,
)

from stopwise.llm.bag_minhash import compute_signatures, weighted_jaccard
from stopwise.llm.components import connected_components
from stopwise.llm.keys import document_key, might_contain
from stopwise.llm.prefix_filter import find_cross_cluster_pairs
from stopwise.llm.texts import (
    Bags,
    apply_text_udf,
    mix64,
    hash_spans,
    split_words,
    to_struct_array,
)
from stopwise.operators.joins import join_splittable
from stopwise.sources.scratch import materialize, materialize_with_count

_SKETCH_SCHEMA = "struct<bag: struct<checksum: bigint, first_bucket: bigint>, buckets: array<bigint>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    Texts are lowercased and split on whitespace. A pair with similarity s shares no band with probability
    (1 - s ** band_slots) ** bands. With the defaults, that is 3 in a million at 0.8 and lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5

    def bags(self, texts: pa.Array) -> Bags:
        """Return the bag (multiset) of shingles for each text."""
        return split_words(pc.utf8_lower(texts)).shingles(self.shingle_words)

    def sketch(self, text: Column) -> Column:
        """Return a struct of `bag` (a fingerprint of the multiset) and `buckets` (one LSH bucket per band)."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            bags = self.bags(texts)
            signatures = (
                compute_signatures(bags, self.bands * self.band_slots)
                .view(np.uint64)
                .ravel()
            )
            band_starts = np.arange(0, len(signatures), self.band_slots)
            buckets = hash_spans(
                signatures, band_starts, band_starts + self.band_slots
            ).view(np.int64)
            weighted_hashes = mix64(bags.elements + 1).view(np.int64) * bags.weights
            checksums = np.add.reduceat(weighted_hashes, bags.offsets[:-1])
            return to_struct_array(
                bag=to_struct_array(
                    checksum=checksums, first_bucket=buckets[:: self.bands]
                ),
                buckets=pa.FixedSizeListArray.from_arrays(buckets, self.bands),
            )

        return apply_text_udf(compute_sketches, _SKETCH_SCHEMA, text)

    def between(self, left: Column, right: Column) -> Column:
        """Return the exact weighted Jaccard similarity of two text columns."""

        def compute_similarity(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            return pa.array(
                weighted_jaccard(self.bags(left_texts), self.bags(right_texts))
            )

        return apply_text_udf(compute_similarity, "double", left, right)


# Editing a word changes five shingles, so 0.8 tolerates about one edit per 45 words; 0.4 tolerates one per 12.
EDITED_COPY_SIMILARITY = SimilarityConfig(threshold=0.4, bands=96, band_slots=3)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ID, its cluster ID (`class_id`) and the cluster's row count (`class_size`).

    A cluster is a connected component of the near-duplicate graph, identified by its smallest document ID.
    A text shorter than the shingle size forms a single shingle. Null, empty and blank texts are duplicates
    of each other. Duplicate rows are preserved, rows with a null or non-unique ID are compared by their
    own text, and empty input produces empty output.
    """
    return _assign_clusters(docs, similarity, doc_id, text).select(
        col("key.id").alias(doc_id), col("root.id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster, unmodified, breaking ties by hash."""
    clusters = _assign_clusters(docs, similarity, doc_id, text).where("class_size > 1")
    duplicate_keys = materialize(
        clusters.selectExpr("key", "key = root AS stays"), "grouped"
    )
    key = document_key(docs[doc_id], docs[text])
    maybe_duplicate = might_contain(key, duplicate_keys)
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        docs.where(maybe_duplicate)
        .select(key.alias("key"), struct("*").alias("row"))
        .withColumn("repeat", row_number)
        .where("repeat = 1")
        .join(duplicate_keys.where("NOT stays"), "key", "left_anti")
    )
    return docs.where(~maybe_duplicate).union(deduplicated.select("row.*"))


def _assign_clusters(
    docs: DataFrame, config: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return each row's `key`, the smallest key in its cluster (`root`) and `class_size`."""
    texts = docs.select(
        document_key(docs[doc_id], docs[text]).alias("key"), docs[text].alias("text")
    )
    sketches = texts.select("key", config.sketch(col("text")).alias("sketch"))
    sketches = materialize(sketches.select("key", "sketch.*"), "sketches")
    bags = sketches.groupBy("bag").agg(
        F.min("key").alias("key"),
        F.count("*").alias("rows"),
        any_value("buckets").alias("buckets"),
    )
    bags = materialize(bags, "bags")

    clustered = _with_root(
        bags.select("key", "bag", "rows"), _link_near_duplicates(bags, texts, config)
    )
    clustered = materialize(clustered, "classes")
    cluster_sizes = clustered.groupBy("root").agg(F.sum("rows").alias("class_size"))
    bag_clusters = join_splittable(clustered, cluster_sizes, ["root"]).select(
        "bag", "root", "class_size"
    )
    return sketches.select("key", "bag").join(bag_clusters, "bag")


def _link_near_duplicates(
    bags: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the cluster `root` for each distinct bag whose `key` is connected to a smaller key."""
    candidates = materialize(_find_candidates(bags), "candidates")
    texts = texts.where(might_contain(col("key"), candidates)).dropDuplicates(["key"])
    texts = materialize(texts.join(candidates, "key", "left_semi"), "candidate-texts")
    members = materialize(_explode_bucket_members(candidates), "buckets")

    pivot_pairs = (
        members.where("key != pivot")
        .selectExpr("key AS one", "pivot AS other")
        .distinct()
    )
    edges, _ = _verify_pairs(pivot_pairs, texts, config)
    roots = connected_components(edges)

    unresolved, count = materialize_with_count(
        texts.join(_find_unresolved_members(members, roots), "key"), "unsettled"
    )
    if count:
        pairs = find_cross_cluster_pairs(unresolved, config.bags, config.threshold)
        edges, count = _verify_pairs(pairs, unresolved, config)
    return connected_components(edges.union(roots)) if count else roots


def _find_candidates(bags: DataFrame) -> DataFrame:
    """Return keys that collide with others, their shared `buckets` and total collision count (`company`)."""
    key_buckets = bags.select("key", explode("buckets").alias("bucket"))
    shared_buckets = (
        key_buckets.groupBy("bucket")
        .agg((F.count("*") - 1).alias("company"))
        .where("company > 0")
    )
    return (
        join_splittable(key_buckets, shared_buckets, ["bucket"])
        .groupBy("key")
        .agg(F.sum("company").alias("company"), collect_list("bucket").alias("buckets"))
    )


def _explode_bucket_members(candidates: DataFrame) -> DataFrame:
    """Return one row per shared bucket and key, with the bucket's `pivot` and size (`crowd`).

    The pivot is the member with the most collisions. In a group of variants, it is the one closest to
    their common content, so most members are similar to it even if they are not similar to each other.
    """
    key_buckets = candidates.select(
        "key", "company", explode("buckets").alias("bucket")
    )
    pivots = key_buckets.groupBy("bucket").agg(
        F.max(struct("company", "key"))["key"].alias("pivot"),
        F.count("*").alias("crowd"),
    )
    return join_splittable(key_buckets.drop("company"), pivots, ["bucket"])


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "key", "left").withColumn("root", coalesce("root", "key"))


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `key` and `root` for non-pivot members of buckets with an uncompared, unconnected pair."""
    non_pivots = _with_root(
        members.where("crowd > 2 AND key != pivot").select("bucket", "key"), roots
    )
    mixed_buckets = (
        non_pivots.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .where("mixed")
    )
    return (
        join_splittable(non_pivots, mixed_buckets, ["bucket"], "left_semi")
        .select("key", "root")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Materialize the (`one`, `other`) pairs that meet the threshold and return them with their count."""
    for side in ("one", "other"):
        pairs = pairs.join(
            texts.select(col("key").alias(side), col("text").alias(f"{side}_text")),
            side,
        )
    scored_pairs = pairs.withColumn(
        "similarity", config.between(col("one_text"), col("other_text"))
    )
    edges = scored_pairs.where(col("similarity") >= config.threshold).select(
        "one", "other"
    )
    return materialize_with_count(edges, "links")
