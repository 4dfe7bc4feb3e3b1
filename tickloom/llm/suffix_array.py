"""Suffix array and LCP array construction for a text shard, and merging of sorted runs."""

from collections.abc import Sequence

import numpy as np

from tickloom.llm.batches import changes

# Prefix length for the initial sort, leaving one byte of each 64-bit key for the length.
_INITIAL_PREFIX_BYTES = 7

# Kasai's algorithm is vectorised across lanes of this many positions, processed in lockstep.
_LANE_SIZE = 64


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of the byte array `data` and its inverse, the rank array.

    Uses prefix doubling (Larsson and Sadakane, 2007): a suffix's rank is the last index of its
    group, and only unsorted groups are refined, using the rank of the suffix `depth` bytes ahead.
    """
    n = len(data)
    suffix_array = np.arange(n)
    unsorted_indices = np.arange(n)
    rank = np.full(n + 1, -1)
    keys = _uint64_windows(data, ">u8")[:n] & ~np.uint64(0xFF)
    keys |= np.minimum(n - suffix_array, _INITIAL_PREFIX_BYTES).astype(np.uint64)
    suffixes = suffix_array.copy()
    depth = _INITIAL_PREFIX_BYTES
    while len(unsorted_indices):
        sort_order = np.argsort(keys)
        suffix_array[unsorted_indices] = suffixes = suffixes[sort_order]
        group_sizes = np.diff(
            np.flatnonzero(changes(keys[sort_order])), append=len(unsorted_indices)
        )
        group_ranks = np.repeat(
            unsorted_indices[np.cumsum(group_sizes) - 1], group_sizes
        )
        rank[suffixes] = group_ranks
        is_unsorted = np.repeat(group_sizes > 1, group_sizes)
        unsorted_indices = unsorted_indices[is_unsorted]
        suffixes = suffixes[is_unsorted]
        keys = (
            group_ranks[is_unsorted] * (n + 1) + rank[np.minimum(suffixes + depth, n)]
        )
        depth *= 2
    return suffix_array, rank[:n]


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Lengths are capped at `limit`. Follows Kasai et al. (2001): in text order, the LCP drops by at
    most one per position, so the known prefix is skipped. The rest is compared 8 bytes at a time.
    """
    n = len(data)
    windows = _uint64_windows(data, "<u8")
    predecessors = np.where(rank > 0, suffix_array[rank - 1], n)
    lcp_array = np.zeros(n, np.int64)
    lcp = np.zeros(-(-n // _LANE_SIZE), np.int64)
    for step in range(min(_LANE_SIZE, n)):
        suffixes = np.arange(step, n, _LANE_SIZE)
        prev_suffixes = predecessors[step::_LANE_SIZE]
        max_lcp = np.minimum(n - np.maximum(suffixes, prev_suffixes), limit)
        lcp = np.clip(lcp[: len(suffixes)] - 1, 0, max_lcp)
        lanes = np.flatnonzero(lcp < max_lcp)
        while len(lanes):
            offsets = lcp[lanes]
            diff_bits = (
                windows[suffixes[lanes] + offsets]
                ^ windows[prev_suffixes[lanes] + offsets]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
            lcp[lanes] = np.minimum(offsets + equal_bytes, max_lcp[lanes])
            lanes = lanes[(diff_bits == 0) & (lcp[lanes] < max_lcp[lanes])]
        lcp_array[rank[step::_LANE_SIZE]] = lcp
    return lcp_array


def merge_runs(
    runs: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `(keys, values)` runs with sorted, distinct keys, keeping the minimum value per key.

    Runs are merged pairwise, using binary search to insert one run's keys into the other.
    """
    if len(runs) == 1:
        return runs[0]
    left_keys, left_values = merge_runs(runs[: len(runs) // 2])
    right_keys, right_values = merge_runs(runs[len(runs) // 2 :])
    if not len(left_keys):
        return right_keys, right_values
    indices = np.searchsorted(left_keys, right_keys)
    is_match = left_keys[np.minimum(indices, len(left_keys) - 1)] == right_keys
    left_values = left_values.copy()
    left_values[indices[is_match]] = np.minimum(
        left_values[indices[is_match]], right_values[is_match]
    )
    insert_at = indices[~is_match]
    return np.insert(left_keys, insert_at, right_keys[~is_match]), np.insert(
        left_values, insert_at, right_values[~is_match]
    )


def _uint64_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,)).astype(np.uint64)
