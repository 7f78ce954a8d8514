"""Join keys for edit-distance-1 neighbourhoods over a reduced alphabet (Boytsov 2011).

Hashing letters to a few symbols never increases the edit distance between two words, and it keeps a word's
full neighbourhood small: about twice its length times the alphabet size, regardless of the script.

Many words have the same reduced form. To limit collisions, each key also includes a hash of the unedited
half of the word in its original letters. Keys are computed from prefix sums without building neighbour
strings, so the cost is linear in word length.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.llm.texts import (
    GOLDEN_GAMMA,
    to_list_array,
    group_indices,
    ranks_within_groups,
    to_bytes_and_offsets,
    mix64,
    hash_spans,
)

# (letters removed, letters added) for a deletion, a substitution and an insertion.
_EDIT_OPERATIONS = ((1, 0), (1, 1), (0, 1))


class ReducedWords:
    """Words mapped to an alphabet of size `symbols`, with polynomial hash sum(symbol * base ** position)."""

    def __init__(self, words: pa.Array, symbols: int):
        self._symbols = symbols
        self._letters, self._starts, self._lengths = _to_code_points(words)
        self._powers = np.cumprod(
            np.full(self._lengths.max(initial=0) + 1, GOLDEN_GAMMA, np.uint64)
        )
        terms = (mix64(self._letters) % symbols + 1) * self._powers[
            ranks_within_groups(self._lengths)
        ]
        self._sums = np.append(np.uint64(0), np.cumsum(terms))

    def own_keys(self) -> pa.Array:
        """Return two index keys per word, combining its reduced hash with the hash of each half."""
        reduced_hashes = (
            self._sums[self._starts + self._lengths] - self._sums[self._starts]
        )
        keys = np.column_stack(
            [
                mix64(reduced_hashes + half_hashes)
                for half_hashes in self._halves(self._lengths)
            ]
        )
        return pa.FixedSizeListArray.from_arrays(keys.view(np.int64).ravel(), 2)

    def neighbour_keys(self, wanted: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
        """Return each word's distinct keys for all single-symbol edits, filtered by the `wanted` predicate.

        Substituting a symbol with itself is included, because different letters can map to the same symbol.
        """
        matches = []
        for n_removed, n_added in _EDIT_OPERATIONS:
            word_indices, partial_hashes, powers = self._around_gaps(n_removed, n_added)
            for symbol in range(1, self._symbols + 1) if n_added else [0]:
                keys = mix64(partial_hashes + symbol * powers).view(np.int64)
                mask = wanted(keys)
                matches.append(np.stack([keys[mask], word_indices[mask]]))
        matches = np.hstack(matches)
        matches = matches[:, np.lexsort(matches)]
        keys, word_indices = matches[:, np.diff(matches, prepend=-1).any(axis=0)]
        return to_list_array(
            np.ascontiguousarray(keys), word_indices, len(self._lengths)
        )

    def _around_gaps(
        self, n_removed: int, n_added: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per edit position, the word index, the hash without the new symbol and that symbol's multiplier."""
        n_positions = self._lengths + 1 - n_removed
        new_lengths = self._lengths + n_added - n_removed
        word_indices = group_indices(n_positions)
        positions = ranks_within_groups(n_positions)
        starts = self._starts[word_indices]
        ends = (self._starts + self._lengths)[word_indices]
        prefix_hashes = self._sums[starts + positions] - self._sums[starts]
        shift = pow(GOLDEN_GAMMA, n_added - n_removed, 1 << 64)
        suffix_hashes = (
            self._sums[ends] - self._sums[starts + positions + n_removed]
        ) * shift
        first_half, second_half = self._halves(new_lengths.clip(min=0))
        unedited_half = np.where(
            positions >= new_lengths[word_indices] // 2,
            first_half[word_indices],
            second_half[word_indices],
        )
        return (
            word_indices,
            prefix_hashes + suffix_hashes + unedited_half,
            self._powers[positions],
        )

    def _halves(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash each word's prefix and suffix, sized as the two halves of a word with `lengths` letters."""
        starts = self._starts
        ends = self._starts + self._lengths
        first_half = hash_spans(self._letters, starts, starts + lengths // 2)
        return first_half, ~hash_spans(
            self._letters, np.maximum(ends - (lengths + 1) // 2, starts), ends
        )


def one_edit_apart(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Return whether each pair of words has a Levenshtein distance of exactly 1, measured in code points."""
    left, left_starts, left_lengths = _to_code_points(ones)
    right, right_starts, right_lengths = _to_code_points(others)
    min_len = np.minimum(left_lengths, right_lengths)
    max_len = np.maximum(left_lengths, right_lengths)
    pair_indices = group_indices(min_len)
    offsets = ranks_within_groups(min_len)

    def count_matching(
        left_origins: np.ndarray, right_origins: np.ndarray, direction: int
    ) -> np.ndarray:
        mismatch = (
            left[left_origins[pair_indices] + direction * offsets]
            != right[right_origins[pair_indices] + direction * offsets]
        )
        match_lengths = min_len.copy()
        np.minimum.at(match_lengths, pair_indices[mismatch], offsets[mismatch])
        return match_lengths

    prefix_len = count_matching(left_starts, right_starts, 1)
    suffix_len = count_matching(
        left_starts + left_lengths - 1, right_starts + right_lengths - 1, -1
    )
    return pa.array(
        (max_len - min_len <= 1)
        & (prefix_len < max_len)
        & (prefix_len + suffix_len >= max_len - 1)
    )


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, with each word's start offset and length."""
    code_points = np.frombuffer(
        to_bytes_and_offsets(words)[0].decode().encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    return code_points, np.cumsum(lengths) - lengths, lengths
