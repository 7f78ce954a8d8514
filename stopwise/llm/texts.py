"""Vectorised byte- and word-level text utilities for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 1 << 18

# An odd base for polynomial hashes, and the multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the given byte values to 1 and all others to 0."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))

# Digits, a-z and all non-ASCII bytes.
ALPHANUMERIC = byte_class(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)


def as_text(text: Column) -> Column:
    """Cast a column to a UDF-safe string: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def apply_text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    *texts: Column,
    slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply `func` to text columns as an Arrow UDF, passing it slices that contain no nulls."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            func(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(part.cast(arrow_type) for part in parts)]
        )

    # Marked nondeterministic so the optimiser does not copy the UDF into filters and evaluate it twice.
    return arrow_udf(apply, result_type).asNondeterministic()(*map(as_text, texts))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `slice_bytes` of text each. A text is never split across slices."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 64, dtype=np.int64)
    start_rows = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*start_rows.tolist(), len(texts)])
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine arrays of equal length into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, count: int
) -> pa.ListArray:
    """Group `values` into `count` lists by `row_indices`, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(count + 1)).astype(np.int32), values
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection that maps similar inputs to unrelated outputs."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of each `values[start:end]`."""
    powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA, np.uint64))
    sums = np.zeros_like(powers)
    np.cumsum(values * powers[:0:-1], out=sums[1:])
    return mix64(
        (sums[ends] - sums[starts])
        * powers[starts]
        * pow(GOLDEN_GAMMA, -len(values), 1 << 64)
    )


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def ranks_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based rank within its group, given the sizes of consecutive groups."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Bags(NamedTuple):
    """One multiset per text, stored as its distinct `elements` in ascending order and their `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each element belongs to."""
        return group_indices(np.diff(self.offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.add.reduceat(self.weights, self.offsets[:-1])


@dataclass
class WordSpans:
    """The words of a batch of texts, as byte spans of `data`. Text i has words `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(
            np.frombuffer(self.data, np.uint8) + 1, self.starts, self.ends
        )

    def spelled(
        self, indices: np.ndarray, null_mask: np.ndarray | None = None
    ) -> pa.Array:
        """Return the words at `indices` as strings, with null where `null_mask` is true."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(pa.array(2 * indices, mask=null_mask))

    def shingles(self, length: int) -> Bags:
        """Return each text's hashed shingles of `length` words. A shorter or empty text is a single shingle."""
        counts = np.maximum(self.counts - length + 1, 1)
        ranks = ranks_within_groups(counts)
        starts = np.repeat(self.offsets[:-1], counts) + ranks
        hashes = hash_spans(
            self.hashes,
            starts,
            starts + np.repeat(self.counts.clip(max=length), counts),
        )
        bounds = np.append(0, np.cumsum(counts))
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        distinct = np.flatnonzero((ranks == 0) | (hashes != np.roll(hashes, 1)))
        return Bags(
            hashes[distinct],
            np.diff(distinct, append=len(hashes)),
            distinct.searchsorted(bounds),
        )


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> WordSpans:
    """Tokenise texts into maximal runs of the byte class `word_bytes`, which must exclude the line feed."""
    data, bounds = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
    )
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return WordSpans(data, starts, ends, starts.searchsorted(bounds))
