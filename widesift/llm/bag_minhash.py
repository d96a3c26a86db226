"""Vectorised BagMinHash signatures (Ertl, 2018) for batches of bags (multisets).

An element of weight w covers the unit levels (0, 1] to (w - 1, w]. Each (element, level) pair has
its own rate-1 Poisson process, shared across bags, whose points are each assigned to a random
signature component. A component's value is its earliest point. Two bags match on a component if and
only if the earliest point across both comes from a level that both cover, so the collision
probability equals their weighted Jaccard similarity.

Levels are not enumerated individually. A range of levels is treated as one process at their combined
rate, and is bisected only while its first point is early enough to affect the signature. The cost
per bag therefore depends on its number of distinct elements and very little on their weights.
"""

import numpy as np

from widesift.llm.words import HASH_INCREMENT, mix_hash, segment_ids, segment_sums

_UNSET = np.iinfo(np.uint64).max
_HALF_BITS = np.uint64(32)
_POINTS_PER_ROUND = 1 << 13


def minhash_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_components: int
) -> np.ndarray:
    """Return a signature of ``n_components`` 32-bit values per bag; all empty bags share one.

    ``elements`` are 64-bit hashes, distinct within a bag, and ``weights`` are positive integers.
    """
    bag_ids = segment_ids(offsets)
    min_points = np.full((len(offsets) - 1, n_components), _UNSET, np.uint64)
    # About 95% of bags fill every component within this limit. The rest retry with it doubled.
    time_limits = (
        n_components
        * (np.log(n_components) + 3)
        / np.maximum(segment_sums(weights, offsets), 1)
    )
    while len(bag_ids):
        indices, seeds, times = _first_points(elements, weights, time_limits[bag_ids])
        _record_points(min_points, bag_ids[indices], seeds, times, time_limits)
        needs_retry = (min_points == _UNSET).any(axis=1)[bag_ids]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        bag_ids = bag_ids[needs_retry]
        time_limits *= 2
    return min_points.astype(np.uint32)


def _first_points(
    elements: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> tuple:
    """Return the element index, seed and first arrival time of covered levels within the time limit.

    The hierarchy starts from the ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on.
    """
    results, range_start = [], 0
    while (indices := np.flatnonzero(weights > range_start)).size:
        width = max(range_start, 1)
        seeds = mix_hash(elements[indices] + np.uint64(range_start) + HASH_INCREMENT)
        lower_bounds = np.full(len(indices), range_start)
        times = _waiting_times(seeds) / width
        range_start += width
        while True:
            active = np.flatnonzero(
                (times <= time_limits[indices]) & (lower_bounds < weights[indices])
            )
            indices = indices[active]
            seeds = seeds[active]
            lower_bounds = lower_bounds[active]
            times = times[active]
            if width == 1:
                break
            width //= 2
            # A random bit assigns the point to one half. The other half's first point arrives later.
            in_upper = mix_hash(~seeds) & np.uint64(1) == 1
            seeds = mix_hash(
                np.append(
                    seeds - HASH_INCREMENT, seeds - HASH_INCREMENT - HASH_INCREMENT
                )
            )
            delays = np.append(in_upper, ~in_upper) * _waiting_times(seeds) / width
            indices = np.tile(indices, 2)
            times = np.tile(times, 2) + delays
            lower_bounds = np.append(lower_bounds, lower_bounds + width)
        results.append((indices, seeds, times))
    return tuple(map(np.concatenate, zip(*results)))


def _record_points(
    min_points: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    times: np.ndarray,
    time_limits: np.ndarray,
) -> None:
    """Simulate each level's process up to its bag's time limit, updating ``min_points`` in place.

    A point is encoded with its arrival time in the upper 32 bits and a random ID in the lower 32,
    so each component's minimum is its earliest point.
    """
    n_components, n_generated = min_points.shape[1], 0
    while len(bag_ids):
        n_points = min(max(_POINTS_PER_ROUND // len(bag_ids), 1), n_components)
        increments = (
            np.arange(n_generated + 1, n_generated + n_points + 1, dtype=np.uint64)[
                :, None
            ]
            * HASH_INCREMENT
        )
        hashes = mix_hash(seeds + increments)
        arrival_times = np.cumsum(
            np.vstack([times, _waiting_times(mix_hash(hashes))]), axis=0
        )
        components = (
            (hashes >> _HALF_BITS) * np.uint64(n_components) >> _HALF_BITS
        ).astype(np.int64)
        # Positive floats sort in the same order as their bit patterns.
        sort_keys = (
            arrival_times[:-1].astype(np.float32).view(np.uint32).astype(np.uint64)
        )
        points = sort_keys << _HALF_BITS | hashes.astype(np.uint32)
        limits = time_limits[bag_ids]
        points[arrival_times[:-1] > limits] = _UNSET
        np.minimum.at(
            min_points.ravel(),
            (bag_ids * n_components + components).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(arrival_times[-1] <= limits)
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = arrival_times[-1][active]
        n_generated = n_generated + n_points


def _waiting_times(seeds: np.ndarray) -> np.ndarray:
    """Convert random bits to exponentially distributed waiting times with mean 1."""
    return -np.log(((seeds >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
