"""Test importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import create_map, lit
from xxhash import xxh64_intdigest

from stopwise.llm.byte_hashes import crc32, xxh64
from stopwise.llm.gram_table import NgramHashTable
from stopwise.llm.importance import (
    SamplingConfig,
    HashedNgramFeatures,
    importance_scores,
    resample,
)
from tests.llm.corpus import documents, random_words
from tests.support import assert_same_rows, collect_rows


def brute_force(
    docs: list[tuple],
    target: list[str | None],
    features: HashedNgramFeatures,
    config: SamplingConfig,
) -> list[dict]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        spans = (
            (i, i + n)
            for n in range(1, features.longest + 1)
            for i in range(len(words) - n + 1)
        )
        return [
            zlib.crc32(b" ".join(words[start:end])) % features.buckets
            for start, end in spans
        ]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        bucket: math.floor(
            1000
            * math.log(
                (target_counts[bucket] + 1)
                * source_total
                / ((source_counts[bucket] + 1) * target_total)
            )
        )
        for bucket in source_counts
    }
    rows, eligible = [], []
    for doc_id, text in docs:
        digest = hashlib.sha256(
            f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        doc_buckets = hash_ngrams(text)
        weight = sum(map(log_ratios.get, doc_buckets))
        score = weight + math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        rows.append(
            dict(
                doc_id=doc_id,
                n_features=len(doc_buckets),
                weight=weight,
                score=score,
                rank=None,
            )
        )
        if len(tokenize(text)) >= config.min_words:
            eligible.append(rows[-1])
    eligible.sort(
        key=lambda row: (-row["score"], row["doc_id"] is None, row["doc_id"] or 0)
    )
    for rank, row in enumerate(
        eligible[: len(eligible) * config.percent // 100], start=1
    ):
        row["rank"] = rank
    return rows


def keyed_by(key_fn) -> dict:
    return {
        "keys_of": lambda ngrams: np.fromiter(
            map(key_fn, ngrams.to_pylist()), np.uint64
        )
    }


@pytest.mark.parametrize(
    ("of_array", "of_one"), [(xxh64, xxh64_intdigest), (crc32, zlib.crc32)]
)
def test_vectorized_hashes_match_reference_libraries_across_lengths(of_array, of_one):
    rng = random.Random(5)
    strings = [rng.randbytes(length) for length in [*range(70)] * 4 + [100_000, 0, 7]]
    for subset in (
        slice(None),
        slice(3, None),
        slice(0, 1),
        slice(40, 45),
        slice(0, 0),
    ):
        assert of_array(pa.array(strings)[subset]).tolist() == list(
            map(of_one, strings[subset])
        )


@pytest.mark.parametrize("keys", [{}, keyed_by(len), keyed_by(lambda ngram: 2**64 - 1)])
def test_hash_table_assigns_one_slot_per_distinct_ngram_despite_collisions(keys):
    vocabulary = [
        word[: 1 + n % 6].encode() for n, word in enumerate(random_words(1, 150))
    ]
    ngrams = random.Random(1).choices(vocabulary, k=2000)
    table = NgramHashTable(pa.array(ngrams), 97, **keys)
    counts = Counter(ngrams)
    assert len(set(zip(ngrams, table.slots))) == len(set(table.slots)) == len(counts)
    assert table.counts[table.slots].tolist() == [counts[ngram] for ngram in ngrams]
    assert table.buckets[table.slots].tolist() == [
        zlib.crc32(ngram) % 97 for ngram in ngrams
    ]


@pytest.mark.parametrize(
    "features", [HashedNgramFeatures(), HashedNgramFeatures(longest=3, buckets=64)]
)
def test_scores_and_ranks_match_reference_on_edge_cases(spark, features):
    rng = random.Random(2)
    fragments = [
        *random_words(1, 30),
        "Ünï😀",
        "UPPER",
        "upper",
        "a_b-c",
        "42",
        "\n",
        "\x7f",
    ]
    docs = [
        (n, " ".join(rng.choices(fragments, k=rng.randint(0, 40)))) for n in range(300)
    ]
    docs += [(n, " ".join(fragments)) for n in range(300, 700)]
    docs += [(700, None), (701, ""), (None, "upper " * 30), *[(702, "42 " * 25)] * 3]
    docs += [(703, "42 ok " * 100_000)]
    target = [None, "", "upper 42 " * 50, " ".join(fragments[:9])]
    config = SamplingConfig(percent=60, seed=7)
    expected = brute_force(docs, target, features, config)
    sampled_scores = {row["doc_id"]: row["score"] for row in expected if row["rank"]}
    assert len(set(sampled_scores.values())) < len(sampled_scores)
    actual = importance_scores(
        documents(spark, docs), documents(spark, enumerate(target)), features, config
    )
    assert_same_rows(actual, expected)


def test_resampling_returns_unchanged_rows_that_resemble_the_target(spark):
    rng = random.Random(3)
    topics = [random_words(topic, 40) for topic in range(10)]
    rows = [(n, rng.choices(topics[n % 10], k=30)) for n in range(200)]
    docs = documents(spark, rows * 2).withColumn("tags", create_map(lit("a"), lit(1)))
    sampled = resample(docs, documents(spark, [(0, topics[3] * 20)]))
    assert_same_rows(sampled, collect_rows(docs.where("doc_id % 10 = 3")))


def test_handles_empty_corpus_and_empty_target(spark):
    empty_df = documents(spark, [])
    docs = [(n, " ".join(random_words(n, 20))) for n in range(19)]
    assert resample(empty_df, documents(spark, docs)).count() == 0
    expected = brute_force(docs, [], HashedNgramFeatures(), SamplingConfig())
    assert_same_rows(importance_scores(documents(spark, docs), empty_df), expected)
