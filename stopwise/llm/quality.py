"""Document quality scoring with a rule ensemble trained on text statistics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from stopwise.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from stopwise.llm.texts import (
    Bags,
    byte_class,
    group_indices,
    apply_text_udf,
    to_bytes_and_offsets,
    split_words,
    to_struct_array,
)
from stopwise.operators.joins import join_splittable

# Each character class yields one statistic: the fraction of a text's characters in that class.
_CHARACTER_CLASSES = {
    "capital_share": byte_class(string.ascii_uppercase.encode()),
    "digit_share": byte_class(string.digits.encode()),
    "punctuation_share": byte_class(b".,;:"),
    "emphasis_share": byte_class(b"!?"),
    "symbol_share": byte_class(b"#$%&*+<=>@\\^_`{|}~[]"),
}
STATISTIC_COLUMNS = [
    *_CHARACTER_CLASSES,
    "words",
    "word_bytes",
    "words_per_line",
    "one_byte_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
]

_LINE_BYTES = byte_class(set(range(256)) - set(b"\n\r"))


def text_statistics(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ID and the `STATISTIC_COLUMNS` computed over its full text.

    All statistics are 0 for null or empty text. Duplicate rows are preserved, and empty input produces
    empty output.
    """
    schema = f"struct<{', '.join(f'{name}: double' for name in STATISTIC_COLUMNS)}>"
    statistics = docs.select(
        doc_id,
        apply_text_udf(_compute_statistics, schema, docs[text]).alias("statistics"),
    )
    return statistics.select(doc_id, "statistics.*")


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    label: str = "quality",
    **options,
) -> RuleEnsemble:
    """Fit a binary classifier on the output of `text_statistics`, passing `options` to `fit_rule_ensemble`.

    Multiple labels for a document are resolved by majority vote, with ties going to 1. Null IDs and
    labels other than 0 or 1 are ignored. Only the statistics are used as features.
    """
    majority_labels = (
        labels.where(col(label).isin(0, 1))
        .groupBy(doc_id)
        .agg(F.round(avg(label)).alias("label"))
    )
    training_df = join_splittable(
        statistics.select(doc_id, *STATISTIC_COLUMNS), majority_labels, [doc_id]
    )
    return fit_rule_ensemble(training_df, STATISTIC_COLUMNS, "label", **options)


def with_quality_score(
    statistics: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score` >= `threshold`, else 0).

    Scoring uses no Python UDFs and covers every row, including duplicates and empty texts. Empty input
    produces empty output.
    """
    scored = statistics.withColumn("score", model.probability())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    char_counts = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    char_ratios = {}
    for name, lookup_table in _CHARACTER_CLASSES.items():
        positions = np.flatnonzero(np.frombuffer(data.translate(lookup_table), bool))
        char_ratios[name] = np.diff(positions.searchsorted(offsets)) / char_counts

    words = split_words(pc.ascii_lower(texts))
    lines = split_words(texts, _LINE_BYTES)
    text_indices = group_indices(words.counts)
    lengths = words.ends - words.starts
    hashes = words.hashes
    unigrams = words.shingles(1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    top_word_ratio = (
        np.maximum.reduceat(unigrams.weights, unigrams.offsets[:-1]) / unigrams.sizes
    )
    return to_struct_array(
        **char_ratios,
        words=words.counts,
        word_bytes=mean_over_words(lengths),
        words_per_line=words.counts / np.maximum(lines.counts, 1),
        one_byte_word_share=mean_over_words(lengths == 1),
        top_word_share=top_word_ratio * (words.counts > 0),
        stutter_share=mean_over_words(
            (hashes == np.roll(hashes, 1)) & (np.diff(text_indices, prepend=-1) == 0)
        ),
        repeated_word_share=_repeated_share(unigrams),
        repeated_trigram_share=_repeated_share(words.shingles(3)),
        repeated_line_share=_repeated_share(lines.shingles(1)),
    )


def _repeated_share(bags: Bags) -> np.ndarray:
    return 1 - np.diff(bags.offsets) / bags.sizes
