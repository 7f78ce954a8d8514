"""Select documents that resemble a target dataset using importance resampling (Xie et al. 2023).

The corpus and the target are each represented by word n-gram counts in a fixed number of hash buckets.
A document's weight is its log-likelihood ratio of target to corpus. Adding Gumbel noise and taking the
top scores samples without replacement, in proportion to the likelihood ratios.

The corpus is scanned twice. Only bucket counts are collected to the driver, and ranking uses only one
narrow row per document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    conv,
    count_if,
    desc,
    floor,
    lit,
    log,
    sha2,
    struct,
    substring,
    when,
)

from stopwise.llm.gram_table import NgramHashTable, extract_word_ngrams
from stopwise.llm.keys import might_contain, row_key
from stopwise.llm.texts import as_text, apply_text_udf, iter_slices, to_struct_array
from stopwise.operators.joins import join_splittable
from stopwise.operators.ordered import with_global_row_number
from stopwise.sources.scratch import materialize, materialize_with_metrics

# Every task holds one count or log ratio per bucket, which takes at most 8 MiB.
MAX_BUCKETS = 1 << 20

# Log values are rounded down to thousandths so that sums don't depend on the summation order.
_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Text features made by hashing n-grams of 1 to `longest` words into `buckets` buckets."""

    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"n-grams have one word or more, and fall into 1 to {MAX_BUCKETS} buckets"
            )

    def in_words(self, n_words: int) -> int:
        """Return the number of features in a text of `n_words` words."""
        return sum(max(n_words - offset, 0) for offset in range(self.longest))

    def count(self, df: DataFrame, text: str = "text") -> np.ndarray:
        """Return the feature count of each bucket, summed over all texts."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for texts in (
                batch["text"][part]
                for batch in batches
                for part in iter_slices(batch["text"])
            ):
                table = NgramHashTable(
                    extract_word_ngrams(texts, self.longest)[0], self.buckets
                )
                np.add.at(counts, table.buckets, table.counts)
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {"bucket": nonzero_buckets, "n": counts[nonzero_buckets]}
            )

        partial_df = df.select(as_text(df[text]).alias("text")).mapInArrow(
            count_partition, "bucket long, n long"
        )
        totals = partial_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return counts

    def weigh(self, text: Column, log_ratios: np.ndarray) -> Column:
        """Return a struct of a text's `n_features` and `weight`, the sum of its features' bucket log ratios."""

        def compute_weights(texts: pa.Array) -> pa.Array:
            ngrams, text_indices = extract_word_ngrams(texts, self.longest)
            table = NgramHashTable(ngrams, self.buckets)
            weights = np.zeros(len(texts), np.int64)
            np.add.at(weights, text_indices, log_ratios[table.buckets[table.slots]])
            return to_struct_array(
                n_features=np.bincount(text_indices, minlength=len(texts)),
                weight=weights,
            )

        return apply_text_udf(
            compute_weights, "struct<n_features: bigint, weight: bigint>", text
        )


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling `percent` of the documents that have at least `min_words` words.

    The sample size is rounded down, and `seed` makes the noise deterministic.
    """

    percent: float = 10
    min_words: int = 20
    seed: int = 2024

    def noise(self, doc_id: Column) -> Column:
        """Return standard Gumbel noise in thousandths, from the first 32 bits of the SHA-256 of seed and id."""
        digest = sha2(concat(lit(f"{self.seed}:"), as_text(doc_id)), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / float(
            1 << 32
        )
        return floor(-_FIXED_POINT_SCALE * log(-log(uniform)))


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's fixed-point log ratio of target to corpus frequency, with add-one smoothing."""
    corpus = corpus_counts + 1.0
    target = target_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def importance_scores(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    config: SamplingConfig = SamplingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, `n_features`, `weight`, `score` and, if sampled, 1-based `rank` of each row in `docs`.

    `target` must have a `text` column. Rows are ranked by descending score, then by id with nulls last.
    Null and empty texts have no features and weight 0, and a null id gets the same noise as an empty id.
    Duplicate rows are counted separately and get consecutive ranks. An empty target is treated as a uniform
    distribution over the buckets, and an empty corpus returns no rows.
    """
    ranked_df = _rank_documents(
        docs, struct(docs[doc_id].alias("id")), text, target, features, config
    )
    return ranked_df.select(
        col("key.id").alias(doc_id), "n_features", "weight", "score", "rank"
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    config: SamplingConfig = SamplingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows sampled by `importance_scores`, unchanged. Very few unsampled texts are shuffled."""
    key = row_key(docs, doc_id)
    sampled_df = _rank_documents(docs, key, text, target, features, config).where(
        col("rank").isNotNull()
    )
    sampled_df = materialize(sampled_df.select("key"), "drawn")
    candidates_df = docs.where(might_contain(key, sampled_df)).select(
        key.alias("key"), struct("*").alias("row")
    )
    return join_splittable(
        sampled_df, candidates_df.dropDuplicates(["key"]), ["key"]
    ).select("row.*")


def _rank_documents(
    docs: DataFrame,
    key: Column,
    text: str,
    target: DataFrame,
    features: HashedNgramFeatures,
    config: SamplingConfig,
) -> DataFrame:
    log_ratios = bucket_log_ratios(features.count(docs, text), features.count(target))
    is_eligible = col("n_features") >= features.in_words(config.min_words)
    scored_df = (
        docs.select(
            key.alias("key"), features.weigh(docs[text], log_ratios).alias("found")
        )
        .select("key", "found.*")
        .withColumn("score", col("weight") + config.noise(col("key.id")))
    )
    scored_df, metrics = materialize_with_metrics(
        scored_df, "scores", eligible=count_if(is_eligible)
    )
    ranked_df = with_global_row_number(
        scored_df, [is_eligible.desc(), desc("score"), asc_nulls_last("key.id"), "key"]
    )
    sample_size = min(
        int(metrics["eligible"] * config.percent // 100), metrics["eligible"]
    )
    return ranked_df.withColumn(
        "rank", when(col("position") <= sample_size, col("position"))
    )
