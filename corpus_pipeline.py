"""Training corpus pipeline: language filtering, deduplication, decontamination, redaction and mixing.

Each stage takes the Spark session, the previous stage's output and the input table directory, and
returns the same columns it received. Extra columns pass through, distinct texts are never merged
because of a null or duplicate id, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stopwise.llm.decontamination import drop_contaminated
from stopwise.llm.language_id import fit_language_model, filter_by_language
from stopwise.llm.mixing import mix_sources
from stopwise.llm.near_dedup import drop_near_duplicates
from stopwise.llm.queries import is_held_out, read_table, rotating_weights
from stopwise.llm.secret_scan import redact_secrets
from stopwise.sources.scratch import RollingCheckpoint


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have a top language probability below 0.5.

    The model is trained on the `lang` labels, so texts that match none of those languages are also dropped.
    If there is no training data, all documents are kept.
    """
    model = fit_language_model(docs.where(~is_held_out()))
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and drop duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap `benchmark` passages by 5% or more. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` (null for null text). No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to source weights of 5, 2 and 1. Texts with no words are dropped."""
    return mix_sources(docs, rotating_weights)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's checkpoint in shared storage replaces the previous one."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for name, stage in STAGES:
        docs = checkpoint.materialize(stage(spark, docs, sf_dir), name)
    return docs
