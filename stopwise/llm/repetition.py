"""Quality filters based on the fraction of a text's characters in repeated n-grams and lines.

Each text is evaluated independently, so no shuffle is needed. N-gram hashes are extended incrementally from
one length to the next, and only at positions where the shorter n-gram was repeated, since no other position
can start a longer repeat.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    size,
    struct,
    try_divide,
    when,
)

from stopwise.llm.texts import (
    GOLDEN_GAMMA,
    WordSpans,
    group_indices,
    apply_text_udf,
    mix64,
    split_words,
    to_struct_array,
)

SYMBOL_PATTERN = "[#*$%&|<>]"

# Maximum fraction of characters in the most frequent n-gram and in all duplicate n-grams, keyed by
# n-gram length (Rae et al. 2021, table A1).
TOP_NGRAM_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
DUPLICATE_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. Limits are inclusive; characters are code points within words.

    The two base rules require at least `min_words` words, of which at most `max_repeat_percent` percent
    are in a repeated n-gram of length `repeat_window`. The other rules limit symbol, line and character ratios.
    """

    min_words: int = 50
    repeat_window: int = 3
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_lines: float = 0.3
    max_duplicate_line_chars: float = 0.2
    top_gram_limits: Mapping[int, float] = field(default_factory=TOP_NGRAM_LIMITS.copy)
    duplicated_gram_limits: Mapping[int, float] = field(
        default_factory=DUPLICATE_NGRAM_LIMITS.copy
    )

    def figures(self, text: Column) -> Column:
        """Return a struct of the metrics used by the rules; see `repetition_report`."""
        metric_names = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "n_lines",
            "dup_line_chars",
            *(f"top_{n}gram_chars" for n in self.top_gram_limits),
            *(f"dup_{n}gram_chars" for n in self.duplicated_gram_limits),
        ]

        def compute_metrics(texts: pa.Array) -> pa.Array:
            counts = self._count(texts)
            return to_struct_array(**{name: counts[name] for name in metric_names})

        return apply_text_udf(
            compute_metrics,
            f"struct<{', '.join(f'{name}: bigint' for name in metric_names)}>",
            text,
        )

    def fails_base(self, metrics: Column) -> Column:
        """Return whether a text is too short or has too many words in repeated n-grams."""
        n_words = metrics["n_words"]
        return (n_words < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * n_words
        )

    def broken(self, metrics: Column) -> Column:
        """Return the violated rules: `base` if a base rule fails, plus the name of each metric over its limit."""
        ratio_limits = {
            "n_symbols": ("n_words", self.max_symbols_per_word),
            "n_dup_lines": ("n_lines", self.max_duplicate_lines),
            "dup_line_chars": ("word_chars", self.max_duplicate_line_chars),
            **{
                f"top_{n}gram_chars": ("word_chars", limit)
                for n, limit in self.top_gram_limits.items()
            },
            **{
                f"dup_{n}gram_chars": ("word_chars", limit)
                for n, limit in self.duplicated_gram_limits.items()
            },
        }
        violations = (
            when(
                try_divide(metrics[numerator], metrics[denominator]) > limit, numerator
            )
            for numerator, (denominator, limit) in ratio_limits.items()
        )
        return array_compact(array(when(self.fails_base(metrics), "base"), *violations))

    def _count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = _EncodedWords(split_words(texts))
        counts = {
            "n_words": np.diff(words.offsets),
            "word_chars": np.diff(words.chars_before[words.offsets]),
            "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).to_numpy(),
            **_count_duplicate_lines(texts, words),
        }
        max_length = max(
            [self.repeat_window, *self.top_gram_limits, *self.duplicated_gram_limits]
        )
        for ngrams in words.repeats(max_length):
            n = ngrams.length
            covered_words, counts[f"dup_{n}gram_chars"] = words.coverage(
                ngrams.places, n
            )
            if n == self.repeat_window:
                counts["n_repeat_words"] = covered_words
            if n in self.top_gram_limits:
                _, counts[f"top_{n}gram_chars"] = words.coverage(
                    words.most_frequent(ngrams), n
                )
        return counts


def repetition_report(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ID, full-text metrics, `base_failed`, `kept` and violated rules (`broken`).

    Words are split on ASCII whitespace and lines on line feeds. Both are compared exactly, and lines with
    no words are ignored. `n_dup_lines` and `dup_line_chars` cover lines that duplicate an earlier line.
    `n_repeat_words` and `dup_<n>gram_chars` cover every occurrence of a repeated n-gram, including the
    first. `top_<n>gram_chars` covers the occurrences of the most frequent repeated n-gram, with ties going
    to the earliest. Words in overlapping occurrences are counted once.

    Null, empty and blank texts have all-zero metrics and fail the base rules. Duplicate rows are preserved,
    IDs may be null, and empty input produces empty output. A task needs memory of about 40 times the size
    of its longest text.
    """
    metrics = col("figures")
    return docs.select(
        docs[doc_id].alias("id"), rules.figures(docs[text]).alias("figures")
    ).select(
        col("id").alias(doc_id),
        "figures.*",
        rules.fails_base(metrics).alias("base_failed"),
        (size(rules.broken(metrics)) == 0).alias("kept"),
        rules.broken(metrics).alias("broken"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Return the unmodified rows that `repetition_report` marks as `kept`."""
    metrics_df = docs.select(
        struct("*").alias("row"), rules.figures(docs[text]).alias("figures")
    )
    return metrics_df.where(size(rules.broken(col("figures"))) == 0).select("row.*")


class _RepeatedNgrams(NamedTuple):
    """Sorted start positions (`places`), hashes and frequencies of the n-grams repeated within a text."""

    length: int
    places: np.ndarray
    hashes: np.ndarray
    frequencies: np.ndarray


class _EncodedWords:
    """Flattened, dictionary-encoded words of a batch of texts. Only equal words in the same text share a code."""

    def __init__(self, words: WordSpans):
        tokens = words.spelled(np.arange(len(words.starts)))
        self.starts = words.starts
        self.offsets = words.offsets
        self.owners = group_indices(words.counts)
        self.chars_before = np.append(0, np.cumsum(pc.utf8_length(tokens).to_numpy()))
        self._codes = mix64(_codes(tokens, self.owners).view(np.uint64))

    def repeats(self, max_length: int) -> Iterator[_RepeatedNgrams]:
        """Yield the repeated n-grams for each length from 1 to `max_length`."""
        positions = np.arange(len(self._codes))
        hashes = np.zeros_like(self._codes)
        for length in range(1, max_length + 1):
            in_bounds = positions + length <= self.offsets[self.owners[positions] + 1]
            positions = positions[in_bounds]
            hashes = (
                hashes[in_bounds] * GOLDEN_GAMMA + self._codes[positions + length - 1]
            )
            ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
            frequencies = np.bincount(ngram_ids)[ngram_ids]
            is_repeated = frequencies > 1
            positions = positions[is_repeated]
            hashes = hashes[is_repeated]
            yield _RepeatedNgrams(length, positions, hashes, frequencies[is_repeated])

    def most_frequent(self, ngrams: _RepeatedNgrams) -> np.ndarray:
        """Return the positions of each text's most frequent n-gram, breaking ties by first occurrence."""
        text_indices = self.owners[ngrams.places]
        top_indices = np.lexsort((-ngrams.frequencies, text_indices))[
            text_indices.searchsorted(text_indices)
        ]
        return ngrams.places[ngrams.hashes == ngrams.hashes[top_indices]]

    def coverage(
        self, positions: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the words and characters per text covered by the n-grams at `positions`, which must be sorted."""
        ends = np.minimum(
            positions + length, np.append(positions, len(self.owners))[1:]
        )
        text_indices = self.owners[positions]
        char_counts = self.chars_before[ends] - self.chars_before[positions]
        return self.sum_by_text(text_indices, ends - positions), self.sum_by_text(
            text_indices, char_counts
        )

    def sum_by_text(self, text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum `values` grouped by text index."""
        return np.bincount(text_indices, values, len(self.offsets) - 1).astype(np.int64)


def _codes(strings: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    return (
        text_indices.astype(np.int64) << 32
        | strings.dictionary_encode().indices.to_numpy()
    )


def _count_duplicate_lines(
    texts: pa.Array, words: _EncodedWords
) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    # Word offsets include a line feed after every text, so every line has a one-byte terminator.
    line_starts = np.append(0, np.cumsum(pc.binary_length(lines).to_numpy() + 1))
    char_counts = np.diff(words.chars_before[words.starts.searchsorted(line_starts)])
    is_duplicate = char_counts > 0
    is_duplicate[np.unique(_codes(lines, text_indices), return_index=True)[1]] = False
    return {
        "n_lines": words.sum_by_text(text_indices, char_counts > 0),
        "n_dup_lines": words.sum_by_text(text_indices, is_duplicate),
        "dup_line_chars": words.sum_by_text(text_indices, char_counts * is_duplicate),
    }
