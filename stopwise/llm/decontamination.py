"""Detect benchmark passages in training documents by winnowing (Schleimer et al. 2003).

The minimum of every w consecutive word k-gram hashes is selected as a fingerprint. Two texts that share a
span of w + k - 1 words select the same fingerprint within it, so no shared span of that length is missed.
Each matching fingerprint is expanded to the few word windows that cover it, and these must match too,
which makes the result exact. Documents are joined to distinct fingerprints and distinct windows, never to
items, so a preamble shared by thousands of items costs no more than it would for a single item.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from stopwise.llm.keys import document_key, anti_join_keys
from stopwise.llm.sieve import Sieve
from stopwise.llm.texts import (
    ALPHANUMERIC,
    to_list_array,
    group_indices,
    apply_text_udf,
    hash_spans,
    split_words,
    to_struct_array,
)
from stopwise.operators.joins import join_splittable
from stopwise.sources.scratch import materialize, materialize_with_metrics

_WINNOWED_SCHEMA = """struct<n_words: bigint, prints: array<struct<
    fingerprint: bigint, guarantee: int, place: bigint, before: array<string>, after: array<string>>>>"""


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Measure the overlap of each row of `docs` with `benchmark` (item_id, text).

    A window is `window` consecutive words of an item, or the whole item if it is shorter. A document word
    is a hit if it lies within an occurrence of a window. Returns the id, n_words, n_hit, `spans` (runs of
    hits as end-exclusive word positions), the sorted `item_ids` of items with a matching window, and
    `contaminated`, which is true if there are hits and they make up at least `min_share` of the words.

    Null and empty texts have no words in either input. Duplicate documents each get a row, item ids are
    deduplicated, and items with a null id produce hits but are omitted from `item_ids`. An empty benchmark
    produces no hits.
    """
    return _score_contamination(
        docs, benchmark, window, min_share, doc_id, text
    ).select(
        col("key.id").alias(doc_id),
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `contamination_report` doesn't flag as contaminated."""
    scored_docs = _score_contamination(docs, benchmark, window, min_share, doc_id, text)
    contaminated_keys = materialize(
        scored_docs.where("contaminated").select("key"), "contaminated"
    )
    return anti_join_keys(
        docs, document_key(docs[doc_id], docs[text]), contaminated_keys
    )


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_share: float,
    doc_id: str,
    text: str,
) -> DataFrame:
    item_fingerprints, guarantees = _item_fingerprints(benchmark, window)
    prefilter = Sieve.of(item_fingerprints, "fingerprint")
    winnow = partial(
        _winnow, window=window, guarantees=guarantees, wanted=prefilter.passes
    )
    winnowed_docs = docs.select(
        document_key(docs[doc_id], docs[text]).alias("key"),
        apply_text_udf(winnow, _WINNOWED_SCHEMA, docs[text]).alias("found"),
    )
    winnowed_docs = materialize(winnowed_docs.select("key", "found.*"), "winnowed")

    hits = _verify_fingerprint_matches(
        winnowed_docs.select("key", inline("prints")), item_fingerprints
    )
    n_hit = coalesce("n_hit", lit(0))
    return join_splittable(winnowed_docs.drop("prints"), hits, ["key"], "left").select(
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (try_divide(n_hit, "n_words") >= min_share)).alias(
            "contaminated"
        ),
    )


def _item_fingerprints(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[int]]:
    """Return the item fingerprints with their window length (`needed`), and the guarantee thresholds in use.

    A guarantee threshold is the shortest shared span that is certain to be detected. Items shorter than
    `window` use the largest power of two not exceeding their length, so documents need at most a few sets
    of fingerprints, and usually just one.
    """
    guarantees = sorted({window, *(1 << power for power in range(window.bit_length()))})
    winnowed = apply_text_udf(
        partial(_winnow, window=window, guarantees=guarantees),
        _WINNOWED_SCHEMA,
        col("text"),
    )
    item_guarantee = array_max(
        F.filter(lit(guarantees), lambda length: length <= col("n_words"))
    )
    fingerprints = (
        benchmark.select("item_id", winnowed.alias("found"))
        .select("item_id", "found.n_words", inline("found.prints"))
        .where(col("guarantee") == item_guarantee)
        .withColumn("needed", least("n_words", lit(window)).cast("int"))
        .drop("n_words")
    )
    fingerprints, metrics = materialize_with_metrics(
        fingerprints, "items", guarantees=collect_set("guarantee")
    )
    return fingerprints, sorted(metrics["guarantees"])


def _winnow(
    texts: pa.Array,
    window: int,
    guarantees: Sequence[int],
    wanted: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.Array:
    """Return each text's fingerprints, with the words before (nearest first) and starting at each position."""
    words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
    hashes = words.hashes
    word_text_indices = group_indices(words.counts)
    selected = [np.empty((3, 0), np.int64)]
    for guarantee in (length for length in guarantees if length <= len(hashes)):
        k = guarantee // 2 + 1
        kgram_starts = np.arange(len(hashes) - k + 1)
        kgram_hashes = hash_spans(hashes, kgram_starts, kgram_starts + k).view(np.int64)
        min_offsets = sliding_window_view(kgram_hashes, guarantee - k + 1).argmin(
            axis=1
        )
        valid_starts = np.flatnonzero(
            word_text_indices[: len(min_offsets)] == word_text_indices[guarantee - 1 :]
        )
        positions = valid_starts + min_offsets[valid_starts]
        positions = positions[np.diff(positions, prepend=-1) > 0]
        if wanted:
            positions = positions[wanted(kgram_hashes[positions])]
        selected.append(
            np.stack(
                [positions, kgram_hashes[positions], np.full_like(positions, guarantee)]
            )
        )
    selected = np.hstack(selected)
    positions, fingerprints, guarantee_lengths = selected[:, np.argsort(selected[0])]
    text_indices = word_text_indices[positions]
    text_starts = words.offsets[text_indices]
    text_ends = words.offsets[text_indices + 1]

    def get_context_words(relative_offsets: np.ndarray) -> pa.Array:
        indices = positions[:, None] + relative_offsets
        out_of_bounds = (indices < text_starts[:, None]) | (
            indices >= text_ends[:, None]
        )
        return pa.FixedSizeListArray.from_arrays(
            words.spelled(indices.ravel(), out_of_bounds.ravel()), window
        )

    records = to_struct_array(
        fingerprint=fingerprints,
        guarantee=guarantee_lengths,
        place=positions - text_starts,
        before=get_context_words(-1 - np.arange(window)),
        after=get_context_words(np.arange(window)),
    )
    return to_struct_array(
        n_words=words.counts, prints=to_list_array(records, text_indices, len(texts))
    )


def _with_candidate_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into the windows of `needed` words covering its k-gram, adding `start` and `words`."""
    window_size, lead = col("needed"), col("lead")
    before = array_compact("before")
    after = array_compact("after")
    k = expr("INT(guarantee DIV 2) + 1")
    min_lead = greatest(window_size - size(after), lit(0))
    max_lead = least(window_size - k, size(before))
    words = F.slice("context", col("words_before") - lead + 1, window_size)
    return (
        fingerprints.where(min_lead <= max_lead)
        .withColumns(
            {"context": concat(reverse(before), after), "words_before": size(before)}
        )
        .withColumn("lead", explode(sequence(min_lead, max_lead)))
        .withColumns({"start": col("place") - lead, "words": array_join(words, " ")})
    )


def _verify_fingerprint_matches(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Return the hit count, hit spans and matching item ids of each document containing a benchmark window.

    The `company` column is a 128-bit hash identifying the set of items that contain a window. A document
    is joined to each item set only once, regardless of how many of that set's windows it contains.
    """
    join_keys = ["fingerprint", "guarantee"]
    item_windows = materialize(
        _with_candidate_windows(item_fingerprints)
        .select("words", "item_id")
        .distinct(),
        "windows",
    )
    hash_halves = (
        bit_xor(xxhash64(lit(half), "item_id")).alias(half) for half in ("low", "high")
    )
    windows = item_windows.groupBy("words").agg(struct(*hash_halves).alias("company"))
    item_set_members = (
        join_splittable(item_windows, windows, ["words"])
        .select("company", "item_id")
        .distinct()
    )

    window_sizes = item_fingerprints.select(*join_keys, "needed").distinct()
    candidates = _with_candidate_windows(
        join_splittable(doc_fingerprints, window_sizes, join_keys)
    )
    window_span = struct("start", (col("start") + col("needed")).alias("end")).alias(
        "run"
    )
    hits = join_splittable(
        candidates.select("key", "words", window_span), windows, ["words"]
    ).groupBy("key")
    hits = hits.agg(
        collect_set("run").alias("runs"), collect_set("company").alias("companies")
    )
    hits = materialize(hits, "hits")
    matched_items = (
        join_splittable(
            hits.select("key", explode("companies").alias("company")),
            item_set_members,
            ["company"],
        )
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )

    positions = flatten(
        transform("runs", lambda span: sequence(span["start"], span["end"] - 1))
    )
    next_positions = transform("hit", lambda position: position + 1)
    spans = arrays_zip(
        array_except("hit", next_positions).alias("start"),
        array_except(next_positions, "hit").alias("end"),
    )
    return (
        hits.join(matched_items, "key")
        .withColumn("hit", sort_array(array_distinct(positions)))
        .select(
            "key",
            size("hit").cast("bigint").alias("n_hit"),
            spans.alias("spans"),
            "item_ids",
        )
    )
