"""Test bin completion against exhaustive search, and packed sequences against their source documents."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmart.llm import queries
from reviewmart.llm.bin_completion import (
    best_fit_decreasing,
    pack_sizes,
    waste_lower_bound,
)
from reviewmart.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from reviewmart.llm.tokens import ID_TYPE
from tests.compare import collect_tuples
from tests.llm.texts import make_edge_case_rows, normalize_rows, make_text


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by minimising ``(bin count, last bin load)`` for every subset of items."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        previous_states = (
            (best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best.append(
            min(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
                for (bins, load), size in previous_states
            )
        )
    return best[-1][0]


@settings(max_examples=300)
@given(
    st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11),
    st.sampled_from([30, 31]),
)
def test_small_pools_are_packed_optimally(sizes, capacity):
    bins = pack_sizes(np.array(sizes, np.int64), capacity)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= capacity for items in bins)
    assert len(bins) == optimal_bin_count(sizes, capacity)
    counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
    assert waste_lower_bound(counts) <= len(bins) * capacity - sum(sizes)


def test_bin_completion_uses_fewer_bins_than_best_fit():
    sizes = np.array([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12).repeat(10)
    assert len(best_fit_decreasing(np.bincount(sizes, minlength=101))) == 110
    assert len(pack_sizes(sizes, 100)) == 90


def expected_chunks(rows, encode, capacity):
    for doc_id, text in normalize_rows(rows):
        token_ids = np.array(encode(text), ID_TYPE)
        ends = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def collect_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for *_, length, content, sequence_id, offset in sorted(
        packed_rows, key=lambda row: row[-1]
    ):
        sequences[sequence_id].append((offset, length, content))
    for offsets, lengths, _ in (zip(*chunks) for chunks in sequences.values()):
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return sequences


def test_packs_edge_case_rows_across_multiple_pools(documents, encoder, library_ids):
    rows = make_edge_case_rows() + [
        (doc_id, make_text(doc_id, doc_id)) for doc_id in range(90)
    ]
    rows += [(2000, " a" * 127), (2001, " a" * 128), (2002, " a" * 255)]
    packed_df = pack_chunks(
        split_into_chunks(documents(rows), encoder, 128), 128, pool_size=2000
    )
    packed_rows = collect_tuples(packed_df)
    assert sorted(row[:5] for row in packed_rows) == sorted(
        expected_chunks(rows, library_ids, 128)
    )
    assert sorted(collect_tuples(assemble_sequences(packed_df))) == [
        (
            sequence_id,
            [length for _, length, _ in chunks],
            b"".join(token_ids for *_, token_ids in chunks),
        )
        for sequence_id, chunks in sorted(collect_sequences(packed_rows, 128).items())
    ]


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(
    documents, encoder, frame
):
    assert pack_chunks(split_into_chunks(documents([]), encoder)).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            frame("doc_id long, piece int, length long", [(1, 0, 9), (2, 0, None)]), 8
        )


def test_packs_sample_documents_with_low_waste(
    spark, samples, sample_rows, library_ids
):
    packed_rows = collect_tuples(queries.packed_pieces(spark, samples / "sf0.001"))
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_chunks(sample_rows, library_ids, 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == expected
    assert (
        len(collect_sequences(packed_rows, 1024))
        < 1.03 * sum(row[3] for row in expected) / 1024
    )
