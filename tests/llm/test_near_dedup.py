"""Test BagMinHash and near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stopwise.llm.bag_minhash import compute_signatures, weighted_jaccard
from stopwise.llm.components import connected_components
from stopwise.llm.near_dedup import (
    EDITED_COPY_SIMILARITY,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from stopwise.llm.prefix_filter import find_cross_cluster_pairs
from stopwise.llm.queries import near_duplicates, read_table
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import documents, random_words
from tests.support import collect_rows


def bag(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def similar_pairs(texts: dict[int, str]) -> set[tuple[int, int]]:
    bags = {doc_id: bag(text) for doc_id, text in texts.items()}
    sizes = {doc_id: shingles.total() for doc_id, shingles in bags.items()}
    sets = {doc_id: set(shingles) for doc_id, shingles in bags.items()}
    return {
        (a, b)
        for a, b in combinations(sorted(bags), 2)
        if 5 * min(sizes[a], sizes[b]) >= 4 * max(sizes[a], sizes[b])
        and 9 * sum(min(bags[a][s], bags[b][s]) for s in sets[a] & sets[b])
        >= 4 * (sizes[a] + sizes[b])
    }


def brute_force_classes(texts: dict[int, str]) -> dict[int, int]:
    clusters = {doc_id: doc_id for doc_id in texts}
    for pair in similar_pairs(texts):
        low, high = sorted(clusters[doc_id] for doc_id in pair)
        if low != high:
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def borderline_texts() -> dict[int, str]:
    """Generate edited copies of a few texts, with repeated passages, on both sides of the similarity threshold."""
    rng, texts = random.Random(5), []
    for base_id in range(4):
        base = random_words(base_id, 40) * (1 + base_id % 2) + random_words(100, 70)
        for _ in range(50):
            words = base + random_words(len(texts) + 1000, rng.choice([0, 0, 5, 20]))
            for position in rng.sample(range(0, len(base), 9), rng.randint(1, 4)):
                words[position] = "edited"
            texts.append(" ".join(words))
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("one", "other", "similarity"),
    [
        ("a", "a a a", 1 / 3),
        ("a " * 700, "a " * 1000, 0.7),
        ("a a a b c", "a b b d", 2 / 7),
        ("a", "b", 0),
    ],
    ids=["light", "heavy", "mixed", "disjoint"],
)
def test_signatures_estimate_weighted_jaccard_without_bias(one, other, similarity):
    bags = [
        SimilarityConfig(shingle_words=1).bags(pa.array([text]))
        for text in (one, other)
    ]
    assert weighted_jaccard(*bags)[0] == pytest.approx(similarity)
    left_signature, right_signature = (
        compute_signatures(text_bag, 40_000) for text_bag in bags
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.01
    )


def test_signatures_are_independent_of_batching():
    texts = ["", "a " * 500, *list(borderline_texts().values())[45:90]]
    unbatched = [
        compute_signatures(SimilarityConfig().bags(pa.array([text])), 160)
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(SimilarityConfig().bags(pa.array(texts)), 160),
        np.vstack(unbatched),
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (7, 7),
        (2000, 2000),
    ]
    roots = dict(
        connected_components(
            create_literal_df(spark, edges, "one bigint, other bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


def find_candidate_pairs(
    spark, texts: dict[int, str], root: str = "doc_id"
) -> set[tuple[int, int]]:
    docs = documents(spark, texts.items()).selectExpr(
        "doc_id AS key", f"{root} AS root", "text"
    )
    return set(
        map(
            tuple,
            find_cross_cluster_pairs(docs, SimilarityConfig().bags, 0.8).collect(),
        )
    )


def test_prefix_filter_has_no_false_negatives(spark):
    texts = borderline_texts()
    assert set() < similar_pairs(texts) <= find_candidate_pairs(spark, texts)


def test_shared_passages_and_existing_clusters_yield_no_candidate_pairs(spark):
    overlapping = {
        n: " ".join(random_words(0, 70) + random_words(n, 15)) for n in range(1, 500)
    }
    copies = {n: " ".join([*random_words(900, 70), str(n)]) for n in range(500, 1000)}
    assert (
        find_candidate_pairs(spark, overlapping | copies, root="least(doc_id, 500)")
        == set()
    )


@pytest.mark.parametrize("variants", [300, 600])
def test_template_variants_below_threshold_yield_few_false_positives(spark, variants):
    rng, texts = random.Random(variants), {}
    for doc_id in range(variants):
        words = random_words(0, 200)
        for position, word in zip(
            rng.sample(range(200), 4), random_words(doc_id + 1, 4), strict=True
        ):
            words[position] = word
        texts[doc_id] = " ".join(words)
    true_pairs = similar_pairs(texts)
    candidates = find_candidate_pairs(spark, texts)
    assert set() < true_pairs <= candidates and len(candidates) < 2 * len(true_pairs)


def test_edited_copy_config_detects_up_to_eight_percent_word_edits(spark):
    rng, rows = random.Random(6), []
    for i in range(150):
        original = random_words(1000, 40) + random_words(i, 160)
        edited_positions = set(rng.sample(range(200), 6 + i % 11))
        copy = [
            "?" if position in edited_positions else word
            for position, word in enumerate(original)
        ]
        rows += [(i, original), (i + 500, copy)]
    clusters = dict(
        cluster_near_duplicates(documents(spark, rows), EDITED_COPY_SIMILARITY)
        .drop("class_size")
        .collect()
    )
    assert all(
        cluster_id in (doc_id, doc_id - 500) for doc_id, cluster_id in clusters.items()
    )
    assert sum(clusters[i + 500] == i for i in range(150)) >= 0.98 * 150


def test_clusters_match_brute_force(spark):
    texts = borderline_texts() | {
        900: " ".join(random_words(900, 84)),
        901: " ".join(random_words(900, 104)),
    }
    expected = brute_force_classes(texts)
    assert expected[901] == 900
    rows = collect_rows(cluster_near_duplicates(documents(spark, texts.items())))
    assert {row["doc_id"]: row["class_id"] for row in rows} == expected
    assert {row["class_id"]: row["class_size"] for row in rows} == Counter(
        expected.values()
    )


def test_dedup_keeps_one_row_per_cluster_on_edge_cases(spark):
    long_doc = random_words(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two others"),
        (7, long_doc),
        (8, [*long_doc[:-1], "end"]),
        (9, "twice"),
        (9, "twice"),
        (9, "same id"),
        (None, "twice"),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_rows(deduped_df)) == Counter(
        [1, 4, 6, 7, 9, 9, None]
    )


def test_rows_with_null_or_duplicate_ids_are_clustered_by_text(spark):
    rows = [
        (9, "twice"),
        (9, "twice"),
        (9, "same id"),
        (None, "twice"),
        (None, "no id"),
    ]
    actual = Counter(
        map(tuple, cluster_near_duplicates(documents(spark, rows)).collect())
    )
    assert actual == {(9, 9, 3): 2, (9, 9, 1): 1, (None, 9, 3): 1, (None, None, 1): 1}


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0


def test_job_clusters_match_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_rows(read_table(spark, data_dir, "documents"))
    }
    actual = {
        row["doc_id"]: row["class_id"]
        for row in collect_rows(near_duplicates(spark, data_dir))
    }
    assert actual == brute_force_classes(texts) and len(set(actual.values())) < len(
        actual
    )
