"""Test normalization of spelling variants to their canonical form. The misspellings are synthetic."""

import random

from pyspark.sql.functions import create_map, lit

from stopwise.llm.respelling import normalize_spellings
from stopwise.llm.spelling import extract_words, find_spelling_variants
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import documents
from tests.support import assert_same_rows, collect_rows

VARIANTS_SCHEMA = "word string, root string"


def test_normalization_corrects_injected_typos(spark):
    rng = random.Random(3)
    words = [
        "timetable",
        "Platform",
        "DEPARTURE",
        "übermorgen",
        "connection",
        "to",
        "4:30,",
    ]
    clean_rows = [(doc_id, rng.choices(words, k=30)) for doc_id in range(200)]

    def maybe_inject_typo(word: str) -> str:
        return word[:3] + word[4:] if len(word) > 7 and rng.random() < 0.03 else word

    noisy_rows = [
        (doc_id, list(map(maybe_inject_typo, text))) for doc_id, text in clean_rows
    ]
    assert noisy_rows != clean_rows
    docs = documents(spark, noisy_rows)
    normalized_df = normalize_spellings(
        docs, find_spelling_variants(extract_words(docs))
    )
    assert_same_rows(normalized_df, collect_rows(documents(spark, clean_rows)))


def test_replaces_only_variants_in_edge_case_rows(spark):
    variant_rows = [
        ("statoin", "station"),
        ("statoin", "statue"),
        ("ab", "abc"),
        ("kept", "kept"),
    ]
    variants_df = create_literal_df(
        spark, [*variant_rows, (None, "lost"), ("rootless", None)], VARIANTS_SCHEMA
    )
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "Statoin,\nSTATOIN_9statoin😀 ab", "Station,\nSTATION_9station😀 abc"),
        (3, "statoins éstatoin KePt rootless", "statoins éstatoin KePt rootless"),
        *[(3, "statoin", "station")] * 3,
        (4, "statoin x " * 100_000, "station x " * 100_000),
    ]
    conflicting_cols = dict.fromkeys(
        ["key", "row", "word", "root", "roots"], create_map(lit("a"), lit(1))
    )
    input_df, expected_df = (
        documents(spark, [(case[0], case[i]) for case in cases]).withColumns(
            conflicting_cols
        )
        for i in (1, 2)
    )
    normalized_df = normalize_spellings(input_df, variants_df)
    assert normalized_df.columns == input_df.columns
    assert_same_rows(normalized_df, collect_rows(expected_df))


def test_handles_empty_documents_or_variants(spark):
    docs = documents(spark, [(1, "statoin")])
    assert_same_rows(
        normalize_spellings(docs, create_literal_df(spark, [], VARIANTS_SCHEMA)),
        collect_rows(docs),
    )
    variants_df = create_literal_df(spark, [("statoin", "station")], VARIANTS_SCHEMA)
    assert normalize_spellings(documents(spark, []), variants_df).count() == 0
