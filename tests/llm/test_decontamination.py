"""Test decontamination by greedy string tiling against a brute-force search of all position pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reviewmart.llm import decontamination, queries
from reviewmart.llm.decontamination import benchmark_matches
from reviewmart.llm.tiling import find_greedy_tiles
from tests.compare import collect_tuples
from tests.llm.texts import make_edge_case_rows, make_text, words

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(pattern, text, min_match):
    pattern, text, tiles = [*pattern, None], [*text, ...], []

    def match_length(pattern_pos, text_pos):
        return next(
            offset
            for offset in range(len(pattern))
            if pattern[pattern_pos + offset] != text[text_pos + offset]
        )

    while True:
        positions = (
            (pattern_pos, text_pos)
            for pattern_pos in range(len(pattern))
            for text_pos in range(len(text))
        )
        pattern_pos, text_pos = max(positions, key=lambda pair: match_length(*pair))
        if (length := match_length(pattern_pos, text_pos)) < min_match:
            return tiles
        tiles.append((pattern_pos, text_pos, length))
        (
            pattern[pattern_pos : pattern_pos + length],
            text[text_pos : text_pos + length],
        ) = [None] * length, [...] * length


@given(
    st.lists(st.integers(1, 3), max_size=20),
    st.lists(st.integers(1, 3), max_size=30),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(pattern, text, min_match):
    actual = find_greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert actual == reference_greedy_tiling(pattern, text, min_match)


@pytest.mark.parametrize("common", [0, 10_000])
def test_finds_all_matching_pairs_with_small_vocabulary(
    documents, frame, session, common
):
    rng = random.Random(0)
    texts = [rng.choices("abcdef", k=rng.randrange(60)) for _ in range(40)]
    items = [rng.choices("abcdef", k=rng.randrange(1, 14)) for _ in range(12)]
    tiled_pairs = (
        (doc_id, item_id, sorted(reference_greedy_tiling(item, text, 3)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    )
    expected = [
        pair
        for pair in tiled_pairs
        if 2 * sum(tile[2] for tile in pair[2]) >= len(items[pair[1]])
    ]
    docs_df = documents(enumerate(map(" ".join, texts)))
    benchmark_df = frame(BENCHMARK_SCHEMA, enumerate(map(" ".join, items)), session)
    actual = benchmark_matches(
        docs_df, benchmark_df, min_match=3, common=common
    ).collect()
    assert (
        sorted((row.doc_id, row.item_id, list(map(tuple, row.tiles))) for row in actual)
        == expected
        != []
    )


def test_detects_reordered_and_reformatted_passages_among_edge_case_rows(
    documents, frame, session
):
    item = words(30, "item")
    first, second, third = (" ".join(item[start : start + 10]) for start in (0, 10, 20))
    rows = make_edge_case_rows() + [
        (1, f"{third} {make_text(50, 1)} {first} {make_text(9, 2)} {second}"),
        (2, "“" + ",\n".join(item).replace("é", "É").replace("k", "K") + "”"),
        (3, f"{first} {make_text(5, 3)} {first} {first}"),
        (4, " ".join(reversed(item))),
    ]
    items = [(7, " ".join(item))] * 2 + [
        (8, None),
        (9, ""),
        (10, "x"),
        (None, make_text(70, "twice")),
        (11, "again " * 20),
    ]
    matches_df = benchmark_matches(
        documents(rows), frame(BENCHMARK_SCHEMA, items, session)
    )
    assert sorted(collect_tuples(matches_df.drop("tiles"))) == [
        (1, 7, 1.0),
        (2, 7, 1.0),
        (1007, 11, 1.0),
        (1009, None, 1.0),
    ]


def test_shared_template_does_not_generate_candidate_pairs(
    documents, frame, session, monkeypatch
):
    template = "which of the following is true"
    probes = []
    original_probes = decontamination._probes
    monkeypatch.setattr(
        decontamination,
        "_probes",
        lambda *args: probes.append(original_probes(*args)) or probes[0],
    )
    items = [(item_id, f"{template} {make_text(14, item_id)}") for item_id in range(30)]
    rows = [(doc_id, f"{template} {make_text(20, -doc_id)}") for doc_id in range(1, 30)]
    rows.append((0, f"{template} {make_text(4, 7)}"))
    matches_df = benchmark_matches(
        documents(rows), frame(BENCHMARK_SCHEMA, items, session), common=100
    )
    assert collect_tuples(matches_df.drop("tiles")) == [(0, 7, 0.5)]
    assert (
        min(row.place for row in probes[0].collect()) == 3
    ), "the first three seeds are the template's"


def test_empty_inputs_return_no_matches(documents, frame, session):
    rows = [(1, make_text(20, 1))]
    assert (
        benchmark_matches(
            documents([]), frame(BENCHMARK_SCHEMA, rows, session)
        ).collect()
        == []
    )
    assert (
        benchmark_matches(
            documents(rows), frame(BENCHMARK_SCHEMA, [], session)
        ).collect()
        == []
    )


def test_flags_contaminated_sample_documents(spark, samples, sample_rows):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = pq.read_table(samples / "sf0.001" / "benchmark.parquet")["text"].to_pylist()
    expected = {
        doc_id: any(normalize(item) in normalize(text) for item in items)
        for doc_id, text in sample_rows
    }
    result_df = queries.benchmark_contamination(spark, samples / "sf0.001")
    assert dict(
        collect_tuples(result_df.select("doc_id", "contaminated"))
    ) == expected and any(expected.values())
