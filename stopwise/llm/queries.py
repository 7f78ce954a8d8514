"""Jobs that run the corpus operators on a directory of Parquet tables and return per-record results."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from stopwise.llm.decontamination import contamination_report
from stopwise.llm.importance import importance_scores
from stopwise.llm.language_id import fit_language_model, with_language
from stopwise.llm.mixing import Source, with_copy_counts
from stopwise.llm.near_dedup import cluster_near_duplicates
from stopwise.llm.quality import fit_quality_model, text_statistics, with_quality_score
from stopwise.llm.repetition import repetition_report
from stopwise.llm.secret_scan import SECRET_PATTERNS, with_secrets
from stopwise.llm.top_k import top_k_inner_products
from stopwise.llm.url_filter import with_url_verdicts
from stopwise.llm.warc import build_payload_index, read_archives, write_archives
from stopwise.sources.scratch import materialize, create_scratch_dir

# URL filter rules as (host, path, verdict) tuples.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table: documents, benchmark, labels, pages, embeddings or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return true for the 25% of IDs held out from training, and false otherwise, including for null IDs."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def rotating_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign `SOURCE_WEIGHTS` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its fixed-pattern matches and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    def count_by_kind(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_by_kind, SECRET_PATTERNS),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_by_kind("literal"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix with source weights 5, 2, 1."""
    mix_plan = with_copy_counts(
        read_table(spark, data_dir, "documents"), rotating_weights
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark 13-grams, and a count and digest of the matched items."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES` and allow/block verdict."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = with_url_verdicts(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC and read back their record metadata. Uses temporary files if `archive_dir` is unset."""
    archive_dir = archive_dir or f"{create_scratch_dir(spark, 'warc')}/archives"
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = build_payload_index(read_archives(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of quality label 1, from a model trained without held-out labels."""
    statistics = materialize(
        text_statistics(read_table(spark, data_dir, "documents")), "statistics"
    )
    model = fit_quality_model(
        statistics, read_table(spark, data_dir, "labels").where(~is_held_out())
    )
    scored = with_quality_score(statistics, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_language(docs, fit_language_model(docs.where(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose ID is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_inner_products(vectors, vectors.where(col("vec_id") % 20 == 0), k=20)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, pass/fail status and violated rules."""
    report = repetition_report(read_table(spark, data_dir, "documents"))
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return report.select(*base_cols, "kept", array_join("broken", ",").alias("broken"))


def benchmark_resemblance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance score relative to the benchmark and its rank in a 10% sample."""
    docs = read_table(spark, data_dir, "documents")
    return importance_scores(docs, read_table(spark, data_dir, "benchmark"))
