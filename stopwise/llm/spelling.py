"""Group rare spelling variants under much more frequent words at edit distance 1.

The corpus is scanned once to count words. Each word's edit neighbourhood over a reduced alphabet is then
joined with the reduced vocabulary. Candidates are verified on the original words, so the result is exact.
"""

import math
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from stopwise.llm.reduced_alphabet import ReducedWords, one_edit_apart
from stopwise.llm.sieve import Sieve
from stopwise.llm.texts import apply_text_udf
from stopwise.sources.scratch import materialize, materialize_with_metrics

# ASCII letters and the upper part of Latin-1.
LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
REDUCED_ALPHABET_SIZE = 6


def extract_words(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the document id and `word` for each maximal run of at least `min_length` letters.

    Letters are defined by `LETTER_PATTERN`. Only A-Z are lowercased.
    """
    tokens = regexp_extract_all(
        docs[text], lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(docs[doc_id], explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    ratio: float = 10,
    symbols: int = REDUCED_ALPHABET_SIZE,
    word: str = "word",
) -> DataFrame:
    """Map each distinct word to its preferred spelling and the root of its variant group.

    Returns one row per word with at least `min_length` code points and a count `n` of at least `min_count`.

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near`
    counts a word's neighbours. Its `form` is the most frequent neighbour (ties broken by code point order),
    provided that its count `form_n` is at least `ratio` times the word's own; otherwise both are null.
    Following `form` transitively leads to the `root`, which identifies the group.

    Null words are ignored, duplicate rows count as additional occurrences, and empty input gives empty
    output. `symbols`, the size of the reduced alphabet, affects performance but not the result.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, so the ratio must exceed 1"
        )
    word_counts = (
        occurrences.select(occurrences[word].alias("word"))
        .where(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )
    vocabulary, metrics = materialize_with_metrics(
        word_counts, "vocabulary", most=F.max("n")
    )

    best = F.min(struct((-col("near_n")).alias("rarity"), "near")).alias("best")
    neighbours = (
        find_near_word_pairs(vocabulary, symbols)
        .groupBy("word")
        .agg(count("*").alias("n_near"), best)
    )
    best_n = -col("best.rarity")
    is_form = best_n >= ratio * col("n")
    forms = vocabulary.join(neighbours, "word", "left").select(
        "word",
        when(is_form, col("best.near")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_form, best_n).alias("form_n"),
    )
    forms = materialize(forms, "forms")
    # Counts grow by at least a factor of `ratio` per step, which bounds the length of a chain of forms.
    roots = _resolve_roots(forms, longest_chain=math.log(metrics["most"] or 1, ratio))
    root = coalesce("root", "word").alias("root")
    return forms.join(roots, "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def find_near_word_pairs(
    vocabulary: DataFrame, symbols: int = REDUCED_ALPHABET_SIZE
) -> DataFrame:
    """Return all pairs (word, near, near_n) at edit distance 1, in both directions.

    `vocabulary` must be a materialized table of distinct words (word, n). The result is partitioned by
    word; skew is limited because word length and alphabet size bound the number of neighbours.
    """
    is_near = apply_text_udf(one_edit_apart, "boolean", col("word"), col("near"))
    verified = (
        find_candidate_pairs(vocabulary, symbols)
        .withColumn("is_near", is_near)
        .where("is_near")
    )
    return verified.drop("is_near").repartition("word").distinct()


def find_candidate_pairs(
    vocabulary: DataFrame, symbols: int = REDUCED_ALPHABET_SIZE
) -> DataFrame:
    """Return all pairs at edit distance 1, plus false positives that only match in the reduced alphabet."""

    def compute_word_keys(words: pa.Array) -> pa.Array:
        return ReducedWords(words, symbols).own_keys()

    def explode_join_keys(key_fn: Callable[[pa.Array], pa.Array]) -> DataFrame:
        keyed = vocabulary.withColumn(
            "keys", apply_text_udf(key_fn, "array<bigint>", col("word"))
        )
        return keyed.select("word", "n", explode("keys").alias("key"))

    reduced = materialize(
        explode_join_keys(compute_word_keys).toDF("near", "near_n", "key"),
        "reduced-words",
    )
    bloom_filter = Sieve.of(reduced, "key")

    def compute_neighbour_keys(words: pa.Array) -> pa.Array:
        return ReducedWords(words, symbols).neighbour_keys(bloom_filter.passes)

    return (
        explode_join_keys(compute_neighbour_keys)
        .join(reduced, "key")
        .where("word != near")
        .drop("key", "n")
    )


def _resolve_roots(forms: DataFrame, longest_chain: float) -> DataFrame:
    """Resolve the `root` of each word that has a form by pointer jumping: each self-join doubles the hops."""
    roots = forms.where(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    hops = 1
    while hops < longest_chain:
        joined = roots.join(roots.toDF("root", "beyond"), "root", "left")
        roots = materialize(
            joined.select("word", coalesce("beyond", "root").alias("root")), "roots"
        )
        hops *= 2
    return roots
