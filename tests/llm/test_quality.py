"""Test text statistics and the rule ensemble quality model."""

import shutil

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stopwise.llm.quality import (
    STATISTIC_COLUMNS,
    fit_quality_model,
    text_statistics,
    with_quality_score,
)
from stopwise.llm.queries import is_held_out, quality_scores, read_table
from stopwise.llm.rule_ensemble import fit_rule_ensemble, fit_logistic_lasso
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import get_physical_plan, collect_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_statistics_are_computed_over_full_text(spark):
    texts = [
        None,
        "",
        "Go go go!\nx #1\nx #1",
        "ab " * 200_000 + "$" * 600_000,
        "a, b c. a, b c.",
    ]
    rows = collect_rows(text_statistics(documents(spark, enumerate(texts))))
    assert all(row[name] == 0 for row in rows[:2] for name in STATISTIC_COLUMNS)
    expected = {
        "words": 7,
        "words_per_line": 7 / 3,
        "capital_share": 1 / 19,
        "symbol_share": 2 / 19,
        "stutter_share": 1 / 7,
        "top_word_share": 2 / 7,
        "repeated_word_share": 3 / 7,
        "repeated_line_share": 1 / 3,
        "digit_share": 2 / 19,
        "emphasis_share": 1 / 19,
        "word_bytes": 13 / 7,
        "one_byte_word_share": 2 / 7,
    }
    assert {name: rows[2][name] for name in expected} == pytest.approx(expected)
    assert rows[3]["symbol_share"] == 0.5
    assert (rows[4]["punctuation_share"], rows[4]["repeated_trigram_share"]) == (
        4 / 15,
        1 / 4,
    )


def test_lasso_matches_reference_proximal_gradient_descent():
    rng, penalty = np.random.default_rng(2), 0.02
    features = np.column_stack([np.ones(300), rng.random((300, 8)) < 0.4])
    labels = (
        rng.random(300) < 1 / (1 + np.exp(1 - 3 * features[:, 1] + 2 * features[:, 2]))
    ).astype(float)
    weights = np.zeros(9)
    for _ in range(5000):
        weights -= features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) / 300
        weights[1:] -= weights[1:].clip(-penalty, penalty)
    assert 2 < np.count_nonzero(weights) < 7
    assert fit_logistic_lasso(
        features, labels, np.full(300, 1 / 300), penalty
    ) == pytest.approx(weights, abs=1e-4)


def test_ensemble_recovers_known_conjunction_and_scores_without_udfs(spark):
    df = spark.range(3000).selectExpr(
        *(f"pmod(hash(id, '{name}'), 100) AS {name}" for name in "xyz")
    )
    df = df.selectExpr("*", "INT(x > 60 AND y <= 30) AS good")
    model = fit_rule_ensemble(df, ["x", "y", "z"], "good", max_training_rows=2000)
    top_rule = max(model.weights, key=model.weights.get)
    assert [condition[:2] for condition in top_rule] == [("x", True), ("y", False)]
    assert len(model.weights) < 15 and "x > " in str(model)

    scored_df = with_quality_score(df, model)
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "UDF" not in get_physical_plan(scored_df)
    assert scored_df.where("predicted != good").count() < 30
    for row in collect_rows(scored_df.limit(100)):
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all((row[name] > threshold) == above for name, above, threshold in rule)
        )
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-log_odds)))


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (1, 0), (2, None), (None, 0), (3, 1), (99, 0)], 4 / 5)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    stats_df = text_statistics(
        documents(spark, [(1, "a"), (1, "a"), (2, None), (3, ""), (None, "b")])
    )
    model = fit_quality_model(
        stats_df,
        with_conflicting_columns(create_literal_df(spark, labels, LABELS_SCHEMA)),
    )
    assert [
        row["score"] for row in collect_rows(with_quality_score(stats_df, model))
    ] == pytest.approx([score] * 5)
    assert with_quality_score(stats_df.limit(0), model).count() == 0


def test_job_is_accurate_on_held_out_labels(spark, data_dir):
    scored_df = quality_scores(spark, data_dir)
    assert (
        scored_df.where("score BETWEEN 0 AND 1").count()
        == read_table(spark, data_dir, "documents").count()
    )
    rows = collect_rows(
        scored_df.where("held_out").join(
            read_table(spark, data_dir, "labels"), "doc_id"
        )
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row["predicted"] == label for row in rows if row["quality"] == label]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    before, after = (
        sorted(quality_scores(spark, input_dir).collect())
        for input_dir in (data_dir, str(tmp_path))
    )
    assert before == after
