"""Vectorized BagMinHash (Ertl, 2018) over bags (multisets) of word shingles.

Each element's weight is discretized into unit levels. Each level has a unit-rate Poisson process,
seeded only by the element, whose points are assigned to random signature components. A component
stores the earliest arrival time over all levels within the bag's weights, so the probability that
two bags collide on it equals their weighted Jaccard similarity.

To avoid iterating over every level, one process represents a range of levels and is bisected only
while its first point is early enough to affect the signature. The top-level ranges double in
width, so the common case of weight one requires no splitting.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from lastro.llm.batches import to_list_array, apply_text_udf
from lastro.llm.words import build_character_classes, hash_binary_values, split_words

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Small enough for the Poisson processes of one slice to fit in the CPU cache.
_SLICE_BYTES = 1 << 19
_POINTS_PER_PASS = 1 << 14


class _Processes(NamedTuple):
    """State of a batch of Poisson processes, each at its current point."""

    element: np.ndarray
    seed: np.ndarray
    draw: np.ndarray
    """Random bits of the current point, used to select its signature component."""
    time: np.ndarray

    def at(self, indices: np.ndarray) -> "_Processes":
        return _Processes(*(values[indices] for values in self))


def minhash_sketch(shingle_size: int, num_bands: int, band_size: int) -> Column:
    """Sketch ``text`` as a struct of its shingle bag's ``digest`` and LSH ``buckets``, one per band."""
    char_classes = build_character_classes(r"\S")

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = _sorted_shingle_hashes(texts, char_classes, shingle_size)
        bags = [np.unique(hashes, return_counts=True) for hashes in shingles]
        signatures = (
            compute_signatures(bags, num_bands * band_size)
            .view(np.uint32)
            .astype(np.uint64)
        )
        salted = _mix64(
            signatures + _GAMMA * np.arange(num_bands * band_size, dtype=np.uint64)
        )
        buckets = salted.reshape(-1, num_bands, band_size).sum(axis=2).view(np.int64)
        digests = pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in shingles], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [digests, to_list_array(buckets)], ["digest", "buckets"]
        )

    return_type = pa.struct({"digest": pa.binary(), "buckets": pa.list_(pa.int64())})
    return apply_text_udf(compute_sketches, return_type, _SLICE_BYTES)


def shingle_tokens(shingle_size: int) -> Column:
    """Encode the shingle bag of ``text`` as a set with a distinct token for each occurrence.

    The Jaccard similarity of two such sets equals the weighted Jaccard similarity of the bags.
    """
    char_classes = build_character_classes(r"\S")

    def encode_occurrences(shingles: np.ndarray) -> np.ndarray:
        occurrence = np.arange(len(shingles)) - np.searchsorted(shingles, shingles)
        return (shingles + _GAMMA * occurrence.astype(np.uint64)).view(np.int64)

    def compute_tokens(texts: pa.Array) -> pa.Array:
        return to_list_array(
            list(
                map(
                    encode_occurrences,
                    _sorted_shingle_hashes(texts, char_classes, shingle_size),
                )
            )
        )

    return apply_text_udf(compute_tokens, pa.list_(pa.int64()))


def compute_signatures(
    bags: Sequence[tuple[np.ndarray, np.ndarray]], size: int
) -> np.ndarray:
    """Compute a signature of length ``size`` per bag of (64-bit elements, positive integer weights).

    Points are generated only up to a time horizon. The few bags left with an empty component are
    retried with a doubled horizon, so the result does not depend on its initial value.
    """
    elements, weights = map(np.concatenate, zip(*bags))
    bag_ids = np.repeat(
        np.arange(len(bags)), [len(bag_elements) for bag_elements, _ in bags]
    )
    signatures = np.full((len(bags), size), np.inf)
    horizons = size * (np.log(size) + 2.5) / np.bincount(bag_ids, weights)[bag_ids]
    while len(bag_ids):
        levels = zip(*_iter_single_level_processes(elements, weights, horizons))
        for points in _iter_points(_Processes(*map(np.concatenate, levels)), horizons):
            component = (points.draw & 0xFFFFFF).view(np.int64) * size >> 24
            np.minimum.at(
                signatures.ravel(),
                bag_ids[points.element] * size + component,
                points.time,
            )
        needs_retry = np.isinf(signatures).any(axis=1)[bag_ids]
        bag_ids = bag_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        horizons = 2 * horizons[needs_retry]
    # Round to float32 because the low-order bits of a logarithm can differ between CPUs.
    return signatures.astype(np.float32)


def _iter_single_level_processes(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray
) -> Iterator[_Processes]:
    """Yield processes for the levels within each element's weight that have a point by the horizon."""
    active_indices = np.arange(len(elements))
    range_start = 0
    while len(active_indices):
        width = max(range_start, 1)
        seed = _mix64(_mix64(elements[active_indices]) + np.uint64(range_start))
        ranges = _Processes(active_indices, seed, seed, _waiting_time(seed) / width)
        lower_bounds = np.full(len(active_indices), range_start)
        while True:
            in_bounds = (ranges.time <= horizons[ranges.element]) & (
                lower_bounds < weights[ranges.element]
            )
            indices = np.flatnonzero(in_bounds)
            ranges = ranges.at(indices)
            lower_bounds = lower_bounds[indices]
            if width == 1:
                break
            width //= 2
            ranges = _split_ranges(ranges, width)
            lower_bounds = np.concatenate([lower_bounds, lower_bounds + width])
        yield ranges
        range_start = max(2 * range_start, 1)
        active_indices = active_indices[weights[active_indices] > range_start]


def _split_ranges(ranges: _Processes, width: int) -> _Processes:
    """Bisect each range, returning all lower halves followed by all upper halves.

    One half inherits the parent's point, and the other samples an additional waiting time.
    """
    count = len(ranges.seed)
    parent = ranges.at(np.tile(np.arange(count), 2))
    side = np.repeat(np.uint64([0, 1]), count)
    seed = _mix64(parent.seed + _GAMMA * (side + 1))
    inherits_point = _mix64(parent.seed) & 1 == side
    time = parent.time + np.where(inherits_point, 0, _waiting_time(seed) / width)
    return _Processes(
        parent.element, seed, np.where(inherits_point, parent.draw, seed), time
    )


def _iter_points(processes: _Processes, horizons: np.ndarray) -> Iterator[_Processes]:
    """Yield all points of the single-level processes up to the horizon.

    As fewer processes remain active, each pass generates more points per process.
    """
    yield processes
    while count := len(processes.seed):
        stride = min(-(-_POINTS_PER_PASS // count), 256)
        seeds = (
            processes.seed + _GAMMA * np.arange(1, stride + 1, dtype=np.uint64)[:, None]
        )
        draws = _mix64(seeds)
        waiting_times = _waiting_time(draws)
        times = processes.time + (
            waiting_times if stride == 1 else waiting_times.cumsum(axis=0)
        )
        valid_indices = np.flatnonzero(times <= horizons[processes.element])
        candidates = _Processes(
            np.tile(processes.element, stride), *map(np.ravel, (seeds, draws, times))
        )
        points = candidates.at(valid_indices)
        yield points
        processes = points.at(
            slice(np.searchsorted(valid_indices, (stride - 1) * count), None)
        )


def _sorted_shingle_hashes(
    texts: pa.Array, char_classes: np.ndarray, shingle_size: int
) -> list[np.ndarray]:
    """Return each text's sorted shingle hashes, including duplicates.

    A text with fewer than ``shingle_size`` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts, char_classes)
    hashes = hash_binary_values(words.vocabulary)[words.ids]
    factors = _mix64(_GAMMA * np.arange(1, shingle_size + 1, dtype=np.uint64)) | 1
    hashes_by_doc = (hashes[start:end] for start, end in pairwise(words.bounds))
    return [
        np.sort(np.correlate(doc, factors[: len(doc)])) if len(doc) else doc
        for doc in hashes_by_doc
    ]


def _waiting_time(draws: np.ndarray) -> np.ndarray:
    """Derive unit-mean exponential variates from the 40 bits not used to select the component."""
    return -np.log(((draws >> 24).view(np.int64) + 0.5) * 2.0**-40)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31
