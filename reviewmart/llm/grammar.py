"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one shard's token ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reviewmart.llm.arrays import lengths_to_offsets, concat_ranges, stable_order
from reviewmart.llm.tokens import ID_TYPE

# A rule is stored as two symbols and a length, so it only saves space when used at least four times.
_MIN_PAIR_FREQUENCY = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed shard. Symbols below ``terminals`` are token ids. Symbol ``terminals + i`` represents
    the pair ``rules[i]`` and expands to ``lengths[i]`` ids. Expanding ``sequence`` restores the shard.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, end: int) -> np.ndarray:
        """Decompress the token ids in ``[start, end)`` without expanding symbols outside that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths[self.sequence])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, end)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - start
        ids = np.empty(end - start, ID_TYPE)
        needs_clipping = offsets[first] < start or offsets[last] > end
        while len(symbols):
            in_range = (
                (positions < len(ids)) & (positions + symbol_lengths[symbols] > 0)
                if needs_clipping
                else True
            )
            is_terminal = symbols < self.terminals
            to_emit = np.flatnonzero(in_range & is_terminal)
            to_expand = np.flatnonzero(in_range & ~is_terminal)
            ids[positions.take(to_emit)] = symbols.take(to_emit).astype(ID_TYPE)
            left, right = self.rules.take(
                symbols.take(to_expand) - self.terminals, axis=0
            ).T
            positions = positions.take(to_expand)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left)]
            )
        return ids


def compress(ids: np.ndarray, least_gain: float = 0.03) -> Grammar:
    """Replace frequent pairs with new symbols until a pass saves at most a ``least_gain`` fraction of symbols.

    Each pass replaces every pair occurrence that is more frequent than both pairs it overlaps.
    These are the occurrences that sequential Re-Pair would replace first.
    """
    sequence = ids.astype(ID_TYPE)
    num_terminals = int(sequence.max(initial=0)) + 1
    rules = np.empty((0, 2), np.int64)
    symbol_lengths = np.ones(num_terminals, np.int64)
    candidates = np.arange(len(sequence) - 1)
    while len(sequence) > _MIN_PAIR_FREQUENCY:
        frequent_positions, counts = _frequent_pairs(
            sequence, candidates, len(symbol_lengths)
        )
        positions, use_counts = _occurrences_to_replace(
            len(sequence), frequent_positions, counts
        )
        first_positions = positions[lengths_to_offsets(use_counts)[:-1]]
        pairs = np.column_stack(
            [sequence[first_positions], sequence[first_positions + 1]]
        )
        sequence[positions] = np.repeat(
            len(symbol_lengths) + np.arange(len(use_counts), dtype=ID_TYPE), use_counts
        )

        # A pair of existing symbols never becomes more frequent, so rare pairs are not recounted.
        is_new = sequence >= len(symbol_lengths)
        is_candidate = is_new | np.roll(is_new, -1)
        is_candidate[frequent_positions] = True
        remaining = np.flatnonzero(~np.roll(is_new, 1))
        sequence = sequence.take(remaining)
        candidates = np.flatnonzero(is_candidate.take(remaining[:-1]))

        rules = np.concatenate([rules, pairs])
        symbol_lengths = np.concatenate(
            [symbol_lengths, symbol_lengths[pairs].sum(axis=1)]
        )
        if len(positions) <= least_gain * len(sequence):
            break
    return Grammar(num_terminals, rules, symbol_lengths[num_terminals:], sequence)


def _frequent_pairs(
    sequence: np.ndarray, candidates: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate positions of pairs frequent enough for a rule, grouped by pair, and the group sizes."""
    pair_keys = sequence.take(candidates).astype(np.int64)
    pair_keys *= num_symbols
    pair_keys += sequence[1:].take(candidates)
    order, sorted_keys = stable_order(pair_keys)
    is_frequent = (
        sorted_keys[_MIN_PAIR_FREQUENCY - 1 :] == sorted_keys[: 1 - _MIN_PAIR_FREQUENCY]
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    counts = ends - starts + _MIN_PAIR_FREQUENCY - 1
    return candidates.take(order.take(concat_ranges(starts, counts))), counts


def _occurrences_to_replace(
    size: int, positions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter :func:`_frequent_pairs` to occurrences that outrank overlapping pairs, if enough remain for a rule."""
    # Break frequency ties by hash so that a long chain of pairs is not blocked by its first pair.
    ranks = np.empty(len(counts), np.int32)
    ranks[
        np.argsort(counts << 32 | np.arange(len(counts)) * 0x9E3779B1 & 0xFFFFFFFF)
    ] = np.arange(1, len(counts) + 1)
    priority = np.zeros(size + 1, np.int32)
    left = priority[:-2]
    current = priority[1:-1]
    right = priority[2:]
    current[positions] = np.repeat(ranks, counts)
    # Pairs within a run of the same symbol overlap, so only every other one can be replaced.
    current[np.flatnonzero((current == right) & (current > 0)) | 1] = 0
    is_local_max = ((current > left) & (current > right)).take(positions)
    use_counts = np.add.reduceat(
        is_local_max, lengths_to_offsets(counts)[:-1], dtype=np.int64
    )
    is_frequent = use_counts >= _MIN_PAIR_FREQUENCY
    return (
        positions.compress(is_local_max & np.repeat(is_frequent, counts)),
        use_counts[is_frequent],
    )


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack values at a fixed width of at least 8 bits, preceded by a one-byte width header."""
    width = max(int(values.max(initial=0)).bit_length(), 8)
    as_bytes = values.astype("<u4").reshape(-1, 1).view(np.uint8)
    bits = np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
    return bytes([width]) + np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_bits`."""
    width, data = packed[0], packed[1:]
    bit_offsets = np.arange(8 * len(data) // width) * width
    words = np.ndarray(len(data), "<i8", data + bytes(8), strides=(1,))
    return words[bit_offsets >> 3] >> (bit_offsets & 7) & (2**width - 1)
