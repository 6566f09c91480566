"""Test the vectorised array utilities against plain Python equivalents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reviewmart.llm.arrays import ngram_hashes, merge_spans, sliding_min, stable_order
from reviewmart.llm.ragged import RaggedArray
from reviewmart.llm.tasks import slice_by_size
from reviewmart.llm.words import PUNCTUATION_ATTACHED, split_words


def has_same_grouping(hashes, values) -> bool:
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_ngram_hashes_and_sliding_min_support_any_width(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert has_same_grouping(
        ngram_hashes(np.array(values, np.uint8), width).tolist(), windows
    )
    assert sliding_min(np.array(values), width).tolist() == [
        min(window) for window in windows
    ]


@given(st.lists(st.integers(0, 3) | st.integers(0, 2**63 - 1), max_size=20))
def test_stable_order_sorts_small_and_large_keys(keys):
    sort_indices, sorted_keys = stable_order(np.array(keys, np.int64))
    assert sort_indices.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert sorted_keys.tolist() == sorted(keys)


def test_merges_overlapping_and_adjacent_spans_within_each_group():
    merged = merge_spans(
        *np.array([(0, 5, 9), (0, 0, 3), (0, 3, 4), (1, 0, 2), (0, 6, 7)]).T
    )
    assert np.column_stack(merged).tolist() == [[0, 0, 4], [0, 5, 9], [1, 0, 2]]


@given(
    st.lists(st.none() | st.text("ab\x00é, \n", max_size=60), min_size=1, max_size=6)
)
def test_word_hashes_match_iff_words_are_equal(texts):
    column = pa.array(["sliced away", *texts], pa.string())[1:]
    hashes = split_words(RaggedArray.from_arrow(column), PUNCTUATION_ATTACHED).hashes
    expected = [(text or "").split() for text in texts]
    assert hashes.lengths.tolist() == [len(words) for words in expected]
    assert has_same_grouping(hashes.values.tolist(), sum(expected, []))


def test_slice_by_size_isolates_oversized_row():
    slices = slice_by_size(np.array([2, 2, 9, 0, 4, 1]), 4)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
