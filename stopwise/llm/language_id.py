"""Language identification using unigram models that share one fixed vocabulary.

Each language has its own probability for every piece. A text's likelihood is summed over all possible
segmentations into pieces, so no tokenizer's choice of segmentation favours a language. A uniform
background model represents all languages that are not in the training data.
"""

import os
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stopwise.llm.lattice import Vocabulary
from stopwise.llm.texts import as_text, apply_text_udf, iter_slices, to_struct_array
from stopwise.sources.scratch import materialize

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# All models are shipped to every task, at about 0.4 MB each.
MAX_LANGUAGES = 300

# Use large slices because each distinct chunk is scored only once per slice.
_SLICE_BYTES = 4 << 20
_MODELS_PER_BATCH = 8


def default_vocabulary() -> Vocabulary:
    """Load the multilingual byte-level vocabulary from the TOKENIZER_DIR directory."""
    return Vocabulary.from_rank_file(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Training document counts and piece probabilities for each of the sorted `languages`."""

    vocabulary: Vocabulary
    languages: list[str]
    documents: np.ndarray
    probabilities: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language `lang_pred` and its posterior probability `score`.

        The background model has a prior weight of one document, so a text that fits it better than any
        language scores near 0. Ties go to the first language in sort order. The result is `und` with
        score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return_type = "struct<lang_pred: string, score: double>"
        return apply_text_udf(
            self._predict, return_type, text, slice_bytes=_SLICE_BYTES
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return marginal log-likelihoods, with a row per language (background last) and a column per text."""
        chunks, counts = self.vocabulary.chunks(_normalise(texts))
        starts = np.cumsum(counts) - counts
        chunk_indices = chunks.indices.to_numpy()
        models = np.vstack([self.probabilities, self.vocabulary.uniform_model()])
        model_batches = np.split(
            models, range(_MODELS_PER_BATCH, len(models), _MODELS_PER_BATCH)
        )
        return np.array(
            [
                np.add.reduceat(chunk_log_likelihoods[chunk_indices], starts)
                for model_batch in model_batches
                for chunk_log_likelihoods in self.vocabulary.log_likelihoods(
                    chunks.dictionary, model_batch
                )
            ]
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if self.languages and len(valid_indices):
            log_joint = (
                self.log_likelihoods(texts.take(valid_indices))
                + np.log([*self.documents, 1])[:, None]
            )
            odds = np.exp(log_joint - log_joint.max(axis=0))
            lang_indices[valid_indices] = log_joint[:-1].argmax(axis=0)
            scores[valid_indices] = odds[:-1].max(axis=0) / odds.sum(axis=0)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            score=scores,
        )


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary | None = None,
    iterations: int = 3,
    smoothing: float = 0.01,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation (EM) on all rows that have a language label.

    The texts are aggregated once into counts of distinct chunks per language. Each iteration runs over
    those counts and collects one value per language and piece. Null and empty texts contribute only to
    their language's prior. Duplicate rows are counted separately.
    """
    vocabulary = vocabulary or default_vocabulary()
    labelled_df = (
        docs.select(docs[lang].cast("string"), as_text(docs[text]))
        .toDF("lang", "text")
        .dropna()
    )
    doc_counts = dict(
        labelled_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"column {lang} has more than {MAX_LANGUAGES} values")
    languages = list(doc_counts)
    chunk_counts_df = materialize(_count_chunks(labelled_df, vocabulary), "chunks")

    def m_step(expected: np.ndarray) -> np.ndarray:
        smoothed = expected + np.float32(smoothing) * vocabulary.is_piece
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    probabilities = m_step(
        np.zeros((len(languages), len(vocabulary.is_piece)), np.float32)
    )
    for _ in range(iterations if languages else 0):
        probabilities = m_step(
            _compute_expected_counts(
                chunk_counts_df, vocabulary, languages, probabilities
            )
        )
    return LanguageModel(
        vocabulary, languages, np.array(list(doc_counts.values())), probabilities
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the `lang_pred` and `score` columns from `LanguageModel.predict`.

    Duplicate rows each get a prediction, and empty input returns no rows.
    """
    predicted_df = docs.withColumn("lang_pred", model.predict(docs[text]))
    return predicted_df.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows predicted to be in one of `languages` with a score of at least `min_score`, unchanged.

    `languages` defaults to all languages in the model. Null and empty texts are dropped, duplicate rows
    are kept or dropped together, and empty input returns no rows.
    """
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return (
        docs.select(struct("*").alias("row"), model.predict(docs[text]).alias("found"))
        .where(
            col("found.lang_pred").isin(allowed_languages)
            & (col("found.score") >= min_score)
        )
        .select("row.*")
    )


def _normalise(texts: pa.Array) -> pa.Array:
    """Lowercase, replace newlines with spaces and prepend a space, so a line's first word is like any other."""
    flattened = pc.replace_substring(pc.utf8_lower(texts.cast(pa.string())), "\n", " ")
    return pc.binary_join_element_wise("", flattened, " ")


def _slice_by_language(
    batches: Iterator[pa.RecordBatch], size_col: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield all rows as (language, slice) pairs, with a single language per slice."""
    for batch in batches:
        for language in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], language))
            yield from (
                (language.as_py(), rows[part])
                for part in iter_slices(rows[size_col], _SLICE_BYTES)
            )


def _count_chunks(labelled_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, rows in _slice_by_language(batches, "text"):
            chunks, _ = vocabulary.chunks(_normalise(rows["text"]))
            distinct_chunks = chunks.dictionary.cast(pa.binary())
            counts = np.bincount(chunks.indices.to_numpy())
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "chunk": distinct_chunks,
                    "n": counts,
                }
            )

    partial_df = labelled_df.mapInArrow(
        count_partition, "lang string, chunk binary, n bigint"
    )
    return partial_df.groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    chunk_counts_df: DataFrame,
    vocabulary: Vocabulary,
    languages: list[str],
    probabilities: np.ndarray,
) -> np.ndarray:
    """Return the expected count of each piece in each language under the given probabilities (the E-step)."""

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(probabilities.shape)
        for language, rows in _slice_by_language(batches, "chunk"):
            index = languages.index(language)
            counts[index] += vocabulary.expected_counts(
                rows["chunk"], rows["n"].to_numpy(), probabilities[index]
            )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices.astype(np.int32), "uses": counts.flat[flat_indices]}
        )

    partial_df = chunk_counts_df.mapInArrow(e_step, "cell int, uses double")
    totals = (
        partial_df.groupBy("cell")
        .agg(F.sum("uses").cast("float").alias("uses"))
        .toArrow()
    )
    expected = np.zeros_like(probabilities)
    expected.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return expected
