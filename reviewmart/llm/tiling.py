"""Running Karp-Rabin greedy string tiling for a pair of token sequences (Wise, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reviewmart.llm.arrays import ngram_hashes, lengths_to_offsets


class Tile(NamedTuple):
    """A match of ``length`` consecutive tokens between the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest match of at least ``min_match`` unmarked tokens.

    Ties are broken by the earliest position in the pattern, then in the text. The longest match
    length is found by binary search using n-gram hashes, so repetitive texts cost no more than others.
    """
    pattern_marked = np.zeros(len(pattern), bool)
    text_marked = np.zeros(len(text), bool)

    def find_candidates(length: int) -> tuple[_NGrams, _NGrams]:
        pattern_ngrams = _get_unmarked_ngrams(pattern, pattern_marked, length)
        text_ngrams = _get_unmarked_ngrams(text, text_marked, length)
        has_match = np.isin(pattern_ngrams.hashes, text_ngrams.hashes)
        return (
            _NGrams(pattern_ngrams.starts[has_match], pattern_ngrams.hashes[has_match]),
            text_ngrams,
        )

    tiles = []
    max_length = min(len(pattern), len(text))
    while max_length >= min_match and len(find_candidates(min_match)[0].starts):
        length = min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length)
                if len(find_candidates(mid)[0].starts)
                else (length, mid - 1)
            )
        pattern_ngrams, text_ngrams = find_candidates(length)
        for pattern_start, ngram_hash in zip(
            pattern_ngrams.starts.tolist(), pattern_ngrams.hashes
        ):
            pattern_slice = slice(pattern_start, pattern_start + length)
            if pattern_marked[pattern_slice].any():
                continue
            for text_start in text_ngrams.starts[
                text_ngrams.hashes == ngram_hash
            ].tolist():
                text_slice = slice(text_start, text_start + length)
                if not text_marked[text_slice].any() and np.array_equal(
                    pattern[pattern_slice], text[text_slice]
                ):
                    pattern_marked[pattern_slice] = text_marked[text_slice] = True
                    tiles.append(Tile(pattern_start, text_start, length))
                    break
        max_length = length - 1
    return tiles


class _NGrams(NamedTuple):
    starts: np.ndarray
    hashes: np.ndarray


def _get_unmarked_ngrams(
    tokens: np.ndarray, marked: np.ndarray, length: int
) -> _NGrams:
    marked_prefix_sum = lengths_to_offsets(marked)
    starts = np.flatnonzero(marked_prefix_sum[length:] == marked_prefix_sum[:-length])
    return _NGrams(starts, ngram_hashes(tokens, length)[starts])
