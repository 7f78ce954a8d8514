"""Vectorized BagMinHash signatures of multisets (Ertl 2018).

Each element has a rate-1 Poisson process for every weight level 1, 2, 3, ..., whose points are assigned to
random slots. A bag uses the levels up to each element's weight and keeps the earliest point per slot.
The probability that two signatures match in a slot equals the bags' weighted Jaccard similarity.

To avoid iterating over every level, the ranges (0, 1], (1, 2], (2, 4], (4, 8], ... each use one merged
process, which is bisected only while its first point is early enough to affect the signature.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stopwise.llm.texts import (
    GOLDEN_GAMMA,
    Bags,
    group_indices,
    ranks_within_groups,
    mix64,
)

# Time is measured in integer ticks so that points don't depend on which bags share a batch.
_TICKS_PER_UNIT = 1 << 40
_INFINITE_TIME = np.iinfo(np.int64).max


class _Processes(NamedTuple):
    """Poisson processes for the weight levels (low, high] of elements, with their first arrival times."""

    element: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(values[indices] for values in self))


def compute_signatures(bags: Bags, slots: int) -> np.ndarray:
    """Return a signature of `slots` values for each bag, one per row. Bags must not be empty.

    Only points before a time horizon are sampled. If they fill every slot, later points can't change the
    signature. The few bags left with an empty slot are resampled with the horizon doubled.
    """
    bag_indices = bags.owners
    bag_horizons = (
        slots * (math.log(slots) + 3) / bags.sizes * _TICKS_PER_UNIT
    ).astype(np.int64) + 1
    signatures = np.full((len(bag_horizons), slots), _INFINITE_TIME)
    pending = np.arange(len(bag_indices))
    while len(pending):
        horizon = bag_horizons[bag_indices]
        for element, slot, time in _points(
            bags, _split_to_single_levels(bags, pending, horizon), horizon, slots
        ):
            np.minimum.at(
                signatures.reshape(-1), bag_indices[element] * slots + slot, time
            )
        pending = np.flatnonzero(
            (signatures == _INFINITE_TIME).any(axis=1)[bag_indices]
        )
        bag_horizons *= 2
    return signatures


def weighted_jaccard(left: Bags, right: Bags) -> np.ndarray:
    """Return the weighted Jaccard similarity of each pair of bags: sum of min weights / sum of max weights."""
    overlaps = np.zeros(len(left.offsets) - 1, np.int64)
    for pair in range(len(overlaps)):
        left_slice = slice(*left.offsets[pair : pair + 2])
        right_slice = slice(*right.offsets[pair : pair + 2])
        right_indices = right_slice.start + right.elements[right_slice][
            :-1
        ].searchsorted(left.elements[left_slice])
        is_shared = right.elements[right_indices] == left.elements[left_slice]
        overlaps[pair] = (
            np.minimum(left.weights[left_slice], right.weights[right_indices])
            @ is_shared
        )
    return overlaps / (left.sizes + right.sizes - overlaps)


def _derive_seeds(
    bags: Bags, element: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return mix64(
        bags.elements[element] + ((low << 32) + high).view(np.uint64) * GOLDEN_GAMMA
    )


def _exponential_waiting_times(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 random bits to waiting times of a rate-1 Poisson process, in ticks."""
    uniform = ((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40)
    return (np.log(uniform) * -_TICKS_PER_UNIT).astype(np.int64)


def _start_processes(
    bags: Bags,
    element: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    at: np.ndarray | int,
) -> _Processes:
    return _Processes(
        element,
        low,
        high,
        at
        + _exponential_waiting_times(_derive_seeds(bags, element, low, high))
        // (high - low),
    )


def _joined(*parts: _Processes) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts, strict=True)))


def _split_to_single_levels(
    bags: Bags, elements: np.ndarray, horizon: np.ndarray
) -> _Processes:
    """Return the single-level processes, up to each element's weight, whose first point precedes the horizon."""
    n_ranges = np.frexp(bags.weights[elements] - 1)[1].astype(np.int64) + 1
    high = 1 << ranks_within_groups(n_ranges)
    ranges = _start_processes(
        bags, np.repeat(elements, n_ranges), high >> 1, high, at=0
    )
    levels = []
    while len(ranges.element):
        is_relevant = (ranges.first < horizon[ranges.element]) & (
            ranges.low < bags.weights[ranges.element]
        )
        is_single = ranges.high - ranges.low == 1
        levels.append(ranges.where(is_relevant & is_single))
        element, low, high, first = ranges.where(is_relevant & ~is_single)
        # A random bit picks the half that inherits the first point. Poisson processes are memoryless,
        # so the other half restarts at that time.
        half = (high - low) >> 1
        random_bit = (_derive_seeds(bags, element, low, high) & 1).view(np.int64)
        chosen_low = low + random_bit * half
        other_low = low + (1 - random_bit) * half
        ranges = _joined(
            _Processes(element, chosen_low, chosen_low + half, first),
            _start_processes(bags, element, other_low, other_low + half, first),
        )
    return _joined(*levels)


def _points(
    bags: Bags, levels: _Processes, horizon: np.ndarray, slots: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element, slot, time) batches covering all points of single-level processes before the horizon."""

    def to_slot(random_bits: np.ndarray) -> np.ndarray:
        return ((random_bits & 0xFFFFFF).view(np.int64) * slots) >> 24

    element, time = levels.element, levels.first
    state = _derive_seeds(bags, element, levels.low, levels.high)
    yield element, to_slot(state), time
    while len(element):
        n_draws = (horizon[element] - time) // _TICKS_PER_UNIT + 1
        level = group_indices(n_draws)
        last_draw = np.cumsum(n_draws) - 1
        states = (
            state[level]
            + (ranks_within_groups(n_draws) + 1).view(np.uint64) * GOLDEN_GAMMA
        )
        random_bits = mix64(states)
        cumulative_wait = np.cumsum(_exponential_waiting_times(random_bits))
        times = (
            cumulative_wait
            + (time - np.append(0, cumulative_wait[last_draw[:-1]]))[level]
        )
        elements = element[level]
        before_horizon = times < horizon[elements]
        yield elements, to_slot(random_bits), np.where(
            before_horizon, times, _INFINITE_TIME
        )
        last_draw = last_draw[before_horizon[last_draw]]
        element = elements[last_draw]
        time = times[last_draw]
        state = states[last_draw]
