"""Compact windows (Feng and Deng, 2021): all passages of a text, grouped by their min-hash."""

from __future__ import annotations

import numpy as np

from reviewmart.llm.arrays import concat_ranges
from reviewmart.llm.ragged import RaggedArray

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# An odd multiplier, which permutes 32-bit positions, and its modular inverse.
_HASH_MULTIPLIER = np.uint64(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(0x9E3779B1, -1, 2**32))


class WindowFinder:
    """Finds the compact windows of token sequences, for passages of ``length`` tokens.

    In the Cartesian tree of token hashes, each node is the minimum of its subtree's range, so its
    hash is the min-hash of every passage in that range that contains it. Only subtrees of at least
    ``length`` tokens are built, giving about two nodes per ``length`` tokens.
    """

    def __init__(self, tokens: RaggedArray, length: int) -> None:
        self._offsets = tokens.offsets
        self._length = length
        # Break hash ties by permuted position to keep the tree shallow for repetitive text.
        positions = concat_ranges(np.zeros(len(tokens), np.int64), tokens.lengths)
        self._tie_breaks = (
            positions.astype(np.uint64) * _HASH_MULTIPLIER & _LOW_32_BITS_MASK
        )

    def windows(self, hashes: np.ndarray) -> np.ndarray:
        """Return four arrays: each window's row, min-hash token position, and first and last passage start.

        Positions are relative to the start of the row. Every passage belongs to exactly one window.
        """
        sort_keys = np.append(
            hashes & ~_LOW_32_BITS_MASK | self._tie_breaks, _LOW_32_BITS_MASK
        )
        rows = np.arange(len(self._offsets) - 1)
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        results = [np.empty((4, 0), np.int64)]
        while (is_long_enough := ends - starts >= self._length).any():
            rows = rows[is_long_enough]
            starts = starts[is_long_enough]
            ends = ends[is_long_enough]
            min_keys = np.minimum.reduceat(
                sort_keys[: ends[-1] + 1], _interleave(starts, ends)
            )[::2]
            row_offsets = self._offsets[rows]
            min_positions = row_offsets + (
                min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_BITS_MASK
            ).astype(np.int64)
            first_starts = np.maximum(starts, min_positions - self._length + 1)
            last_starts = np.minimum(min_positions, ends - self._length)
            results.append(
                np.stack(
                    [
                        rows,
                        min_positions - row_offsets,
                        first_starts - row_offsets,
                        last_starts - row_offsets,
                    ]
                )
            )
            rows = rows.repeat(2)
            starts = _interleave(starts, min_positions + 1)
            ends = _interleave(min_positions, ends)
        return np.concatenate(results, axis=1)


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()
