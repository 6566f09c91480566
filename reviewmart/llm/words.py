"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from reviewmart.llm.arrays import (
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from reviewmart.llm.ragged import RaggedArray

_SEPARATOR, _LETTER, _SYMBOL = 0, 1, 2
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_byte_classes(punctuation_class: int) -> bytes:
    classes = np.full(256, _LETTER, np.uint8)
    classes[list(string.punctuation.encode())] = punctuation_class
    classes[list(string.whitespace.encode())] = _SEPARATOR
    return classes.tobytes()


# Byte class tables for each way of handling ASCII punctuation. ASCII whitespace always separates words.
PUNCTUATION_ATTACHED = _build_byte_classes(_LETTER)
PUNCTUATION_DROPPED = _build_byte_classes(_SEPARATOR)
PUNCTUATION_ISOLATED = _build_byte_classes(_SYMBOL)


@dataclass(frozen=True)
class Words:
    """The 64-bit hashes of each text's words, with their byte offsets in the concatenated texts."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: RaggedArray, class_table: bytes) -> Words:
    """Split each text into words, defined as maximal runs of bytes of the same non-separator class."""
    classes = np.frombuffer(texts.values.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[texts.offsets] = True
    in_word = classes != _SEPARATOR
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    hashes = _hash_bytes(texts.values, starts, ends - starts)
    return Words(
        RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, ends
    )


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. Most words fit in the first chunk."""
    chunks = sliding_uint64(data)
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_idx] - 1) // 8
    word_idx = long_idx[segment_ids(tail_counts)]
    chunk_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        chunks[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(mix64(tail_chunks) + chunk_offsets.astype(np.uint64)),
        lengths_to_offsets(tail_counts)[:-1],
    )
    return hashes
