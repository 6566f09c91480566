"""Per-shard suffix array construction and merging of sorted substrings across shards."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewmart.llm.arrays import sliding_uint64, find_runs, stable_order

_INITIAL_SORT_DEPTH = 5


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted by at least the first ``depth`` bytes, and the indices into it
    that the last pass sorted. Only suffixes at those indices can share a prefix of that length.

    Uses prefix doubling (Larsson and Sadakane, 2007): suffixes with equal prefixes form a group,
    ranked by its position in the array. Each pass sorts the groups that still have ties by the rank
    of the suffix after that prefix, which doubles the depth. Fully sorted suffixes are skipped.
    """
    prefixes = sliding_uint64(data).byteswap() >> 8 * (8 - _INITIAL_SORT_DEPTH)
    active, keys = stable_order(prefixes.view(np.int64))
    suffixes = active.copy()
    active_indices = np.arange(len(data))
    ranks = np.zeros(len(data) + depth, np.int32)
    sorted_depth = _INITIAL_SORT_DEPTH
    while len(active) and sorted_depth < depth:
        run_starts, run_lengths = find_runs(keys)
        group_ranks = np.repeat(active_indices[run_starts] + 1, run_lengths)
        ranks[active] = group_ranks
        unsorted = np.flatnonzero(np.repeat(run_lengths > 1, run_lengths))
        active = active[unsorted]
        active_indices = active_indices[unsorted]
        order, keys = stable_order(
            group_ranks[unsorted] * (len(data) + 1) + ranks[sorted_depth:][active]
        )
        suffixes[active_indices] = active = active[order]
        sorted_depth *= 2
    return suffixes, active_indices


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each sorted suffix's longest common prefix (LCP) length with its predecessor, capped at ``depth``.

    Follows Kasai et al. (2001): in text order, a suffix's LCP is one greater than the next suffix's
    as long as their predecessors are also consecutive, so bytes are compared only at the end of each
    such chain. ``suffixes`` may be a subset of the suffix array. ``data`` is treated as zero-padded.
    """
    order, starts = stable_order(suffixes)
    predecessors = suffixes[order - 1]
    is_chain_end = data[predecessors] != data[starts]
    is_chain_end[:-1] |= (np.diff(starts) != 1) | (np.diff(predecessors) != 1)
    is_chain_end[-1:] = True
    chain_ends = np.flatnonzero(is_chain_end)
    mismatches = starts[chain_ends] + _count_matching_bytes(
        data, starts[chain_ends], predecessors[chain_ends], depth
    )
    lcp = np.empty(len(suffixes), np.int64)
    lcp[order] = np.repeat(mismatches, np.diff(chain_ends, prepend=-1)) - starts
    lcp[:1] = 0
    return np.minimum(lcp, depth)


def _count_matching_bytes(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    chunks = sliding_uint64(data, padding=depth)
    match_lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, depth, 8):
        diff_bits = chunks[offset:][left] ^ chunks[offset:][right]
        match_lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        matches = np.flatnonzero(diff_bits == 0)
        active = active[matches]
        left = left[matches]
        right = right[matches]
    return match_lengths


@dataclass(frozen=True)
class SortedStrings:
    """Distinct fixed-length substrings in ascending order. ``starts`` holds their offsets in the
    local byte buffer, and ``places`` holds the earliest corpus position seen for each.
    """

    starts: np.ndarray
    places: np.ndarray


def find_duplicate_starts(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the offset of each ``length``-byte substring that the shard also has at an earlier corpus position.

    ``positions`` holds the corpus position of the substring at each byte, and is negative where none starts.
    """
    suffixes, tied_indices = sort_suffixes(data, length)
    starts, min_positions, _ = _group_equal_strings(
        data, suffixes[tied_indices], positions, length
    )
    return starts[positions[starts] > min_positions]


def deduplicate_strings(
    data: np.ndarray, positions: np.ndarray, length: int
) -> tuple[SortedStrings, np.ndarray]:
    """Return a shard's distinct substrings, sorted for merging, and its :func:`find_duplicate_starts` result."""
    suffixes, tied_indices = sort_suffixes(data, length)
    starts, min_positions, run_starts = _group_equal_strings(
        data, suffixes[tied_indices], positions, length
    )
    first_positions = positions.copy()
    first_positions[starts] = -1
    first_positions[starts[run_starts]] = min_positions[run_starts]
    first_positions = first_positions[suffixes]
    distinct = np.flatnonzero(first_positions >= 0)
    return (
        SortedStrings(suffixes[distinct], first_positions[distinct]),
        starts[positions[starts] > min_positions],
    )


def _group_equal_strings(
    data: np.ndarray, suffixes: np.ndarray, positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return valid substring offsets, each substring's earliest corpus position, and each group's start index."""
    group_ids = np.cumsum(compute_lcp_array(data, suffixes, length) < length)
    is_valid = positions[suffixes] >= 0
    starts = suffixes[is_valid]
    run_starts, run_lengths = find_runs(group_ids[is_valid])
    return (
        starts,
        np.repeat(np.minimum.reduceat(positions[starts], run_starts), run_lengths),
        run_starts,
    )


def merge_strings(
    data: np.ndarray, existing: SortedStrings, new: SortedStrings, length: int
) -> tuple[SortedStrings, np.ndarray]:
    """Merge two shards' substrings by binary search. Also return the later corpus position of each duplicate."""
    if not len(existing.starts):
        return new, existing.places
    strings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    prefixes = np.ndarray(len(strings), ">u8", data, strides=(1,))
    existing_prefixes, new_prefixes = (
        prefixes[side.starts].astype(np.uint64) for side in (existing, new)
    )
    low, high = (
        np.searchsorted(existing_prefixes, new_prefixes, side)
        for side in ("left", "right")
    )
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_less = strings[existing.starts[mid]] < strings[new.starts[active]]
        low[active[is_less]] = mid[is_less] + 1
        high[active[~is_less]] = mid[~is_less]

    found = (
        strings[existing.starts[np.minimum(low, len(existing.starts) - 1)]]
        == strings[new.starts]
    )
    positions = existing.places.copy()
    earlier, later = np.sort([positions[low[found]], new.places[found]], axis=0)
    positions[low[found]] = earlier
    starts = np.insert(existing.starts, low[~found], new.starts[~found])
    merged = SortedStrings(
        starts, np.insert(positions, low[~found], new.places[~found])
    )
    return merged, later[later > earlier]
