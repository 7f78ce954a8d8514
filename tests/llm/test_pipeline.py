"""Test the pipeline stages on a synthetic corpus with known cases. The credential is fake."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from corpus_pipeline import STAGES, run
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, random_words
from tests.support import collect_rows

BENCHMARK_ITEM = random_words(50, 20)
ROWS = [
    *((n, random_words(n, 100)) for n in range(6)),
    (5, random_words(5, 100)),
    (10, None),
    (11, ""),
    (12, "123 456"),
    (13, random_words(1, 100)),
    (14, random_words(2, 99)),
    (15, random_words(15, 100) + BENCHMARK_ITEM),
    (16, [*random_words(16, 99), "password=Xk7pq2Rw9Xk7pq2"]),
    (17, random_words(17, 50_000)),
    (None, random_words(18, 100)),
]
REMOVED_IDS_BY_STAGE = {
    "language_id": [10, 11, 12],
    "near_dedup": [5, 11, 13, 14],
    "decontamination": [15],
    "secret_scan": [],
    "source_mix": [10, 11],
}


def write_tables(spark, output_dir, rows) -> str:
    metadata_cols = {
        "lang": lit("en"),
        "source": expr("STRING(NULL)"),
        "n_chars": expr("BIGINT(length(text))"),
    }
    documents(spark, rows).withColumns(metadata_cols).write.parquet(
        str(output_dir / "documents.parquet")
    )
    benchmark_df = create_literal_df(
        spark, [(1, " ".join(BENCHMARK_ITEM))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("planted"), ROWS)


@pytest.mark.parametrize("name", REMOVED_IDS_BY_STAGE)
def test_stage_removes_only_expected_rows(spark, planted, name):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    result_df = dict(STAGES)[name](spark, docs, planted)
    assert result_df.dtypes == docs.dtypes
    expected = Counter(doc_id for doc_id, _ in ROWS) - Counter(
        REMOVED_IDS_BY_STAGE[name]
    )
    assert Counter(row["doc_id"] for row in collect_rows(result_df)) == expected


def test_pipeline_output_reflects_all_stages(spark, planted):
    rows = collect_rows(run(spark, planted))
    assert Counter(row["doc_id"] for row in rows) == Counter([*range(6), 16, 17, None])
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}
    assert [row["text"][-19:] for row in rows if row["doc_id"] == 16] == [
        "password=[REDACTED]"
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert run(spark, write_tables(spark, tmp_path, [])).count() == 0
