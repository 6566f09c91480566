"""Tests for suffix arrays and substring deduplication against naive sort- and set-based references."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewmart.llm import queries
from reviewmart.llm.suffix_array import compute_lcp_array, sort_suffixes
from reviewmart.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import collect_tuples
from tests.llm.texts import make_edge_case_rows, normalize_rows, make_text


def brute_force_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in dict(normalize_rows(rows)).items():
        data = text.encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [run.span() for run in re.finditer(b"\x01+", mask)]
        results[doc_id] = (
            doc_id,
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, mask) if not removed),
        )
    return [results[doc_id] for doc_id, _ in normalize_rows(rows)]


def collect_dedup_results(docs_df, **options):
    rows = remove_repeated_bytes(docs_df, **options).collect()
    return sorted(
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    )


@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"\xff"]), max_size=30),
    st.sampled_from([8, 20, 33]),
)
def test_suffix_and_lcp_arrays_match_brute_force(parts, depth):
    data = b"".join(parts)
    suffixes, _ = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        compute_lcp_array(np.frombuffer(data, np.uint8), suffixes, depth).tolist()
        == expected_lcp
    )


@pytest.mark.parametrize(
    ("shard_bytes", "bucket_stretches"),
    [(64, 10_000), (200, 4)],
    ids=["merged", "crowded"],
)
def test_matches_brute_force_with_small_shards_and_alphabet(
    documents, shard_bytes, bucket_stretches
):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices("aab\x00é", k=rng.randrange(300))))
        for doc_id in range(60)
    ]
    rows += [(100 + doc_id, rows[7][1]) for doc_id in range(20)] + rows[:10]
    actual = collect_dedup_results(
        documents(rows),
        length=9,
        shard_bytes=shard_bytes,
        bucket_stretches=bucket_stretches,
    )
    assert actual == brute_force_dedup(rows, 9)


def test_edge_case_rows_and_min_length_boundary(documents):
    passage = make_text(40, "shared").encode("ascii", "ignore").decode()
    rows = make_edge_case_rows() + [
        (1, f"<{passage}>"),
        (2, f"[{passage[:99]}]"),
        (3, f"({passage[:100]})"),
        (4, passage[:60]),
        (5, passage[60:120]),
        (2000, dict(make_edge_case_rows())[1008][200_000:300_000]),
    ]
    actual = collect_dedup_results(documents(rows))
    assert actual == brute_force_dedup(rows, 100)
    assert [spans for _, _, spans, _ in actual[1:6]] == [[], [], [(1, 101)], [], []]


def test_empty_table(documents):
    assert collect_dedup_results(documents([])) == []


def test_sample_documents(spark, samples, sample_rows):
    assert sorted(
        collect_tuples(queries.repeated_bytes(spark, samples / "sf0.001"))
    ) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force_dedup(sample_rows, 100)
    ]
