"""Vectorized XXH64 and CRC-32 over arrays of byte strings, avoiding a Python object per short string."""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from stopwise.llm.texts import to_bytes_and_offsets

# The five primes of the XXH64 specification.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5

# XXH64 processes strings of at least this length in stripes. For these, a library call per string is faster.
_STRIPE_BYTES = 32

# CRC-32 lookup table: the result of feeding each byte value into a zeroed register.
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([value]), 0xFFFFFFFF) for value in range(256)], np.uint32
)


def xxh64(strings: pa.Array) -> np.ndarray:
    """Return each string's unsigned XXH64 (seed 0). Short strings are vectorized in 8-, 4- and 1-byte lanes."""
    data, offsets = to_bytes_and_offsets(strings)
    uint64_at = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = np.diff(offsets)
    hashes = lengths.view(np.uint64) + _PRIME_5
    is_long = lengths >= _STRIPE_BYTES

    rows = np.flatnonzero((lengths >= 8) & ~is_long)
    for consumed in range(0, _STRIPE_BYTES - 8, 8):
        lane = (
            _rotate_left(uint64_at[starts[rows] + consumed] * _PRIME_2, 31) * _PRIME_1
        )
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _PRIME_1 + _PRIME_4
        rows = rows[lengths[rows] >= consumed + 16]

    rows = np.flatnonzero(lengths & 4 > 0)
    lane = uint64_at[ends[rows] - (lengths[rows] & 7)] & 0xFFFFFFFF
    hashes[rows] = (
        _rotate_left(hashes[rows] ^ lane * _PRIME_1, 23) * _PRIME_2 + _PRIME_3
    )

    for remaining in (3, 2, 1):
        rows = np.flatnonzero(lengths & 3 >= remaining)
        lane = uint64_at[ends[rows] - remaining] & 0xFF
        hashes[rows] = _rotate_left(hashes[rows] ^ lane * _PRIME_5, 11) * _PRIME_1

    hashes = (hashes ^ hashes >> 33) * _PRIME_2
    hashes = (hashes ^ hashes >> 29) * _PRIME_3
    hashes ^= hashes >> 32
    hashes[is_long] = _hash_each(xxh64_intdigest, strings.filter(is_long))
    return hashes


def crc32(strings: pa.Array) -> np.ndarray:
    """Return each string's unsigned CRC-32. Short strings are vectorized one byte position at a time."""
    data, offsets = to_bytes_and_offsets(strings)
    values = np.frombuffer(data, np.uint8)
    lengths = np.diff(offsets)
    registers = np.full(len(strings), 0xFFFFFFFF, np.uint32)
    is_long = lengths >= _STRIPE_BYTES
    rows = np.flatnonzero(~is_long)
    for consumed in range(lengths[rows].max(initial=0)):
        rows = rows[lengths[rows] > consumed]
        previous = registers[rows]
        registers[rows] = (
            _CRC_TABLE[previous.astype(np.uint8) ^ values[offsets[rows] + consumed]]
            ^ previous >> 8
        )
    checksums = ~registers
    checksums[is_long] = _hash_each(zlib.crc32, strings.filter(is_long))
    return checksums


def _hash_each(hash_fn: Callable[[bytes], int], strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(hash_fn, strings.to_numpy(zero_copy_only=False)), np.uint64, len(strings)
    )


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
