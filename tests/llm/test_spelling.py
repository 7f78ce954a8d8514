"""Test spelling variant detection against an all-pairs comparison. The misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, explode

from stopwise.llm.reduced_alphabet import one_edit_apart
from stopwise.llm.spelling import (
    find_candidate_pairs,
    extract_words,
    find_spelling_variants,
)
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows


def is_near(one: str, other: str) -> bool:
    shorter, longer = sorted((one, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force(counts: dict[str, int], ratio: int = 10) -> list[dict]:
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    best = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=word
        )
        for word in counts
    }
    forms = {
        word: form
        for word, form in best.items()
        if counts[form] >= ratio * counts[word]
    }

    def build_row(word: str) -> dict:
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        metrics = {
            "n": counts[word],
            "n_near": len(neighbours[word]),
            "form_n": counts.get(form),
        }
        return {"word": word, "form": form, "root": root, **metrics}

    return [build_row(word) for word in counts]


def create_word_occurrences(spark, counts: dict):
    counts_df = create_literal_df(spark, counts.items(), "spelling string, times int")
    return with_conflicting_columns(
        counts_df.select(explode(array_repeat("spelling", "times")).alias("word"))
    )


def test_one_edit_apart_matches_reference_on_all_short_words():
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé😀", repeat=length)
    ]
    left, right = zip(*product(words, repeat=2))
    assert one_edit_apart(pa.array(left), pa.array(right)).to_pylist() == list(
        map(is_near, left, right)
    )


@pytest.mark.parametrize("symbols", [1, 3, 6])
def test_variants_match_brute_force_for_any_alphabet_size(spark, symbols):
    rng = random.Random(symbols)
    words = [
        "".join(rng.choices("abcé😀", [6, 4, 1, 1, 1], k=rng.randint(0, 9)))
        for _ in range(900)
    ]
    counts = {word: rng.choice([2, 2, 3, 6, 6, 18, 54, 162]) for word in words}
    expected = brute_force(counts, ratio=3)
    assert any(row["form"] not in (None, row["root"]) for row in expected)
    assert_same_rows(
        find_spelling_variants(
            create_word_occurrences(spark, counts), 0, 2, 3, symbols
        ),
        expected,
    )


def test_handles_ties_thresholds_and_transitive_variants(spark):
    chain = {
        "timetable": 200_000,
        "timetabl": 20_000,
        "timetab": 2000,
        "tumetab": 200,
        "tumetub": 20,
    }
    tie = {"platforé": 30, "platforz": 30, "platfor": 3}
    counts = chain | tie | {"tumetubs": 2, "stations": 19, "station": 2}
    ignored = {"statio": 500, "stationz": 1, None: 5}
    variants_df = find_spelling_variants(
        create_word_occurrences(spark, counts | ignored)
    )
    assert_same_rows(variants_df, brute_force(counts))
    roots = {row.word: row.root for row in variants_df.collect()}
    assert (roots["tumetubs"], roots["platfor"], roots["station"]) == (
        "timetable",
        "platforz",
        "station",
    )


def test_extracts_words_from_edge_case_documents(spark):
    texts = [
        None,
        "",
        "ÉTRANGER Étranger×x under_scores9numbered",
        "repeated",
        "repeated",
        "straßeœuvre",
    ]
    words_df = extract_words(documents(spark, [(None, text) for text in texts]))
    expected = [
        word
        for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
        if len(word) >= 7
    ]
    lowercased = [word.encode().lower().decode() for word in expected]
    assert Counter(row.word for row in words_df.collect()) == Counter(lowercased)


def test_very_long_words_are_processed_in_linear_time(spark):
    long_word = "a" * 300_000
    variants_df = find_spelling_variants(
        extract_words(documents(spark, [(1, [long_word] * 20 + [long_word[1:]] * 2)]))
    )
    assert {
        (len(row.word), len(row.root), row.n_near) for row in variants_df.collect()
    } == {
        (300_000, 300_000, 1),
        (299_999, 300_000, 1),
    }


def test_reduced_alphabet_collisions_do_not_generate_all_pairs(spark):
    rng = random.Random(1)
    counts = {"".join(rng.choices("abcdefghijklmnop", k=8)): 2 for _ in range(5000)}
    assert (
        find_candidate_pairs(
            create_literal_df(spark, counts.items(), "word string, n long"), symbols=1
        ).count()
        < 5000
    )


def test_handles_empty_input(spark):
    assert find_spelling_variants(extract_words(documents(spark, []))).count() == 0
