"""NumPy building blocks for the work inside tasks."""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 generator, and its increment, which serves as a polynomial base.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash of every ``width`` consecutive values, in about log2(width) passes."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, covered = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(_BASE, covered, 2**64)) + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + values[covered:]
            covered += 1
    return mix64(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """The little-endian 64-bit number that starts at each byte, and at ``padding`` more zero bytes."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each part starts if parts of these lengths lie end to end, and where the last ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For parts of these lengths, end to end, the number of the part that each element is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each stretch over which no key changes."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def find_consecutive_runs(
    positions: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`runs`, for stretches over which ``positions`` also rises by one."""
    return find_runs(positions - np.arange(len(positions)), *keys)


def stable_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable sorting order of non-negative 64-bit integers, and the sorted integers.

    Where key and index fit one word together, sorting those words is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (2**index_bits - 1), packed >> index_bits


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of each group that overlap or touch. All values lie in ``range(2**31)``."""
    base = groups.astype(np.int64) << 32
    opens = np.sort(base + starts)
    closes = np.sort(base + ends)
    gap = np.ones(len(opens) + 1, bool)
    gap[1:-1] = opens[1:] > closes[:-1]
    opens, closes = opens[gap[:-1]], closes[gap[1:]]
    return opens >> 32, opens & 0xFFFFFFFF, closes & 0xFFFFFFFF


def coverage(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the spans hold each position in ``range(size)``."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size])
