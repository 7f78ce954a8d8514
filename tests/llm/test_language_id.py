"""Test lattice sums against enumerated segmentations, and language models on held-out documents."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from stopwise.llm.language_id import (
    fit_language_model,
    filter_by_language,
    with_language,
)
from stopwise.llm.lattice import Vocabulary
from stopwise.llm.queries import document_languages, is_held_out, read_table
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_rows

PIECES = [b"a", b"b", b"c", b" ", b"ab", b"bc", b"abca", b" a", b"aa", b"cab"]
VOCABULARY = Vocabulary(PIECES)
TEXTS = [b"abcab aab", b"c", b"aaaaaa", b"cc abcabca b", b"abc"]

# Synthetic samples: Russian, Chinese, Finnish, and both short and very long gibberish.
UNSEEN_LANGUAGE_TEXTS = [
    "Это текст на русском языке, который модель не видела",
    "这是一个模型从未见过的中文句子",
    "Tämä on suomenkielinen lause, jota malli ei ole nähnyt",
    "qzx vvkj wpfh zzqk jjxw",
    "qzx vvkj wpfh " * 50_000,
]


def segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [piece for piece in PIECES if text.startswith(piece)]
    return [
        [VOCABULARY.node(prefix), *rest]
        for prefix in prefixes
        for rest in segmentations(text[len(prefix) :])
    ]


def random_models(count: int) -> np.ndarray:
    shape = (count, len(VOCABULARY.is_piece))
    return np.random.default_rng(1).uniform(0.01, 0.2, shape) * VOCABULARY.is_piece


def test_chunked_forward_pass_sums_all_segmentations():
    models = random_models(3)
    chunks, counts = VOCABULARY.chunks(pa.array(TEXTS))
    assert counts.max() > 1
    chunk_scores = VOCABULARY.log_likelihoods(chunks.dictionary, models)[
        :, chunks.indices.to_numpy()
    ]
    expected = [
        [
            math.log(sum(model[nodes].prod() for nodes in segmentations(text)))
            for text in TEXTS
        ]
        for model in models
    ]
    assert np.allclose(
        np.add.reduceat(chunk_scores, np.cumsum(counts) - counts, axis=1), expected
    )


def test_backward_pass_returns_expected_piece_counts():
    model = random_models(1)[0]
    counts = np.arange(1, len(TEXTS) + 1)
    expected = np.zeros(len(model))
    for text, count in zip(TEXTS, counts, strict=True):
        total = sum(model[nodes].prod() for nodes in segmentations(text))
        for nodes in segmentations(text):
            np.add.at(expected, nodes, count * model[nodes].prod() / total)
    assert np.allclose(
        VOCABULARY.expected_counts(pa.array(TEXTS), counts, model), expected
    )


def forward_backward(
    text: bytes, piece_probs: dict[bytes, float]
) -> tuple[float, Counter]:
    """Return the text's log likelihood and expected piece counts, computed without chunking."""
    arcs = [
        (i, i + len(piece), piece)
        for i in range(len(text))
        for piece in piece_probs
        if text.startswith(piece, i)
    ]
    log_alpha, log_beta = np.full((2, len(text) + 1), -np.inf)
    log_alpha[0] = log_beta[-1] = 0
    for start, end, piece in arcs:
        log_alpha[end] = np.logaddexp(
            log_alpha[end], log_alpha[start] + math.log(piece_probs[piece])
        )
    piece_counts = Counter()
    for start, end, piece in reversed(arcs):
        log_beta[start] = np.logaddexp(
            log_beta[start], log_beta[end] + math.log(piece_probs[piece])
        )
        piece_counts[piece] += piece_probs[piece] * math.exp(
            log_alpha[start] + log_beta[end] - log_alpha[-1]
        )
    return log_alpha[-1], piece_counts


def test_long_unsplittable_chunks_match_reference_forward_backward():
    models = random_models(2)
    texts = [b"abca" * 5000, b"c", b"a" * 256, b"a" * 257, b"cab" * 1366]
    chunks, counts = VOCABULARY.chunks(pa.array(texts))
    assert counts.tolist() == [1] * len(texts)
    for model, actual in zip(
        models, VOCABULARY.log_likelihoods(chunks.dictionary, models), strict=True
    ):
        piece_probs = {piece: model[VOCABULARY.node(piece)] for piece in PIECES}
        log_likelihoods, piece_counts = zip(
            *(forward_backward(text, piece_probs) for text in texts), strict=True
        )
        assert actual == pytest.approx(log_likelihoods, rel=1e-12)
        actual_counts = VOCABULARY.expected_counts(chunks.dictionary, counts, model)
        for piece in PIECES:
            assert actual_counts[VOCABULARY.node(piece)] == pytest.approx(
                sum(c[piece] for c in piece_counts)
            )


def test_fit_and_scores_match_reference_expectation_maximisation(spark):
    train_texts = {"x": ["AA aab\nabca", "aab", "aab"], "y": ["cc bc ccb cab"]}
    pieces = {*PIECES, *(bytes([value]) for value in range(256))}

    def normalize(text: str) -> bytes:
        return f" {text.lower()}".replace("\n", " ").encode()

    models = dict.fromkeys(
        [*train_texts, "background"], dict.fromkeys(pieces, 1 / len(pieces))
    )
    for lang in [*train_texts] * 3:
        counts = sum(
            (
                forward_backward(normalize(text), models[lang])[1]
                for text in train_texts[lang]
            ),
            Counter(),
        )
        models[lang] = {
            piece: (counts[piece] + 0.01) / (counts.total() + 0.01 * len(pieces))
            for piece in pieces
        }

    train_rows = [(text, lang) for lang, texts in train_texts.items() for text in texts]
    model = fit_language_model(
        create_literal_df(spark, train_rows, "text string, lang string"), VOCABULARY
    )
    for row in collect_rows(
        with_language(
            documents(spark, enumerate(["b", "ab c", "cab", "zb", "aa"])), model
        )
    ):
        odds = {
            lang: len(train_texts.get(lang, [None]))
            * math.exp(forward_backward(normalize(row["text"]), probs)[0])
            for lang, probs in models.items()
        }
        best_lang = max(train_texts, key=odds.get)
        assert row["lang_pred"] == best_lang
        assert row["score"] == pytest.approx(
            odds[best_lang] / sum(odds.values()), rel=1e-4
        )


def test_handles_edge_case_rows(spark):
    train_rows = [
        ("aa aab aaa", "x"),
        ("cc bc ccb", "y"),
        ("cc bc ccb", "z"),
        (None, "x"),
        ("aaaa", None),
    ]
    train_df = with_conflicting_columns(
        create_literal_df(spark, train_rows, "text string, lang string")
    )
    model = fit_language_model(train_df, VOCABULARY)
    expected = {
        None: "und",
        "": "und",
        "12 ?! ½": "und",
        "AAA": "x",
        "ccc": "y",
        "a" * 2_000_000: "x",
        "aa " * 100_000 + "cc " * 900_000: "y",
    }
    docs = documents(spark, [*enumerate(expected), (None, "ccc")])
    rows = collect_rows(with_language(docs, model))
    assert len(rows) == len(expected) + 1
    assert {row["text"]: row["lang_pred"] for row in rows} == expected
    expected_scores = {"und": 0, "x": 1, "y": 0.5}
    assert all(
        row["score"] == pytest.approx(expected_scores[row["lang_pred"]], abs=0.01)
        for row in rows
    )

    filtered_df = filter_by_language(docs, model, min_score=0.9)
    assert filtered_df.columns == docs.columns and filtered_df.count() == 2
    assert filter_by_language(docs.limit(0), model).count() == 0
    empty_model = fit_language_model(train_df.limit(0), VOCABULARY)
    assert {
        row["lang_pred"] for row in collect_rows(with_language(docs, empty_model))
    } == {"und"}


def test_job_is_accurate_with_held_out_labels_masked(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir, "documents")
    masked_df = docs.withColumn(
        "lang", when(is_held_out(), "hidden").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_rows(
        document_languages(spark, str(tmp_path)).join(
            docs.select("doc_id", "lang"), "doc_id"
        )
    )
    assert len(rows) == docs.count() and "hidden" not in {
        row["lang_pred"] for row in rows
    }
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        >= 0.95
    )


def test_filter_drops_unseen_languages_and_keeps_known_ones(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    unseen_docs = documents(spark, enumerate(UNSEEN_LANGUAGE_TEXTS))
    rows = collect_rows(with_language(unseen_docs, model))
    assert all(
        row["lang_pred"] in model.languages and 0 <= row["score"] < 0.01 for row in rows
    )
    assert filter_by_language(unseen_docs, model).count() == 0
    assert (
        filter_by_language(docs, model).count()
        == docs.where(col("text").rlike(r"\pL")).count()
    )
