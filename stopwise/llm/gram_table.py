"""Word n-gram extraction and interning for a batch of texts, using a NumPy open-addressing hash table."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.llm.byte_hashes import crc32, xxh64
from stopwise.llm.texts import ALPHANUMERIC, group_indices, split_words

_EMPTY_SLOT = -1


def extract_word_ngrams(texts: pa.Array, max_n: int) -> tuple[pa.Array, np.ndarray]:
    """Return all n-grams of 1 to `max_n` words as space-joined bytes, and the text index of each n-gram.

    A-Z are lowercased first. A word is then a sequence of digits, a-z and non-ASCII characters.
    """
    words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
    word_to_text = group_indices(words.counts)
    space = pa.scalar(" ", pa.large_string())
    remaining_words = words.offsets[word_to_text + 1] - np.arange(len(word_to_text))
    ngrams, text_indices = [], []
    for length in range(1, max_n + 1):
        starts = np.flatnonzero(remaining_words >= length)
        ngrams.append(
            pc.binary_join_element_wise(
                *(words.spelled(starts + i) for i in range(length)), space
            )
        )
        text_indices.append(word_to_text[starts])
    return pa.concat_arrays(ngrams).cast(pa.large_binary()), np.concatenate(
        text_indices
    )


class NgramHashTable:
    """Hash table with one slot per distinct n-gram, keyed by xxhash64 and using linear probing.

    A match requires both the hash key and the bytes to be equal, so colliding n-grams get separate
    slots. The bucket is computed once per distinct n-gram rather than once per occurrence.

    Attributes:
        slots: The slot index of each n-gram occurrence.
        buckets: The crc32 of each slot's n-gram, modulo `n_buckets`.
        counts: The number of occurrences in each slot, or 0 if the slot is empty.
    """

    def __init__(
        self,
        ngrams: pa.Array,
        n_buckets: int,
        keys_of: Callable[[pa.Array], np.ndarray] = xxh64,
    ):
        keys = keys_of(ngrams)
        capacity = 2 << len(keys).bit_length()
        self.slots, slot_to_ngram = _intern_ngrams(ngrams, keys, capacity)
        self.counts = np.bincount(self.slots, minlength=capacity)
        self.buckets = np.zeros(capacity, np.int64)
        occupied = np.flatnonzero(self.counts)
        self.buckets[occupied] = crc32(ngrams.take(slot_to_ngram[occupied])) % n_buckets


def _intern_ngrams(
    ngrams: pa.Array, keys: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot of each occurrence, and the index of a representative occurrence for each slot.

    Probing is vectorized over all occurrences. Identical n-grams follow the same probe sequence, so they
    resolve to the same slot in the same iteration.
    """
    slot_to_ngram = np.full(capacity, _EMPTY_SLOT)
    slot_keys = np.zeros(capacity, np.uint64)
    slots = (keys & (capacity - 1)).view(np.int64)
    pending = np.arange(len(keys))
    while len(pending):
        to_insert = pending[slot_to_ngram[slots[pending]] == _EMPTY_SLOT]
        insert_slots = slots[to_insert]
        slot_to_ngram[insert_slots] = to_insert
        slot_keys[insert_slots] = keys[slot_to_ngram[insert_slots]]

        is_match = slot_keys[slots[pending]] == keys[pending]
        candidates = pending[is_match]
        same_bytes = pc.equal(
            ngrams.take(candidates), ngrams.take(slot_to_ngram[slots[candidates]])
        )
        is_match[is_match] = same_bytes.to_numpy(zero_copy_only=False)
        pending = pending[~is_match]
        slots[pending] = (slots[pending] + 1) & (capacity - 1)
    return slots, slot_to_ngram
