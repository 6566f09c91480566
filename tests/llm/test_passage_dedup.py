"""Tests for compact windows and passage deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reviewmart.llm import passage_dedup, passage_search, queries
from reviewmart.llm.arrays import mix64, lengths_to_offsets
from reviewmart.llm.compact_windows import WindowFinder
from reviewmart.llm.passage_dedup import (
    PassageMatchRule,
    remove_passages,
    find_duplicate_passages,
)
from reviewmart.llm.ragged import RaggedArray
from tests.compare import collect_tuples
from tests.llm.texts import make_edge_case_rows, normalize_rows, make_text, words


def collect_spans(passages_df):
    return {
        row.doc_id: [tuple(span) for span in row.spans] for row in passages_df.collect()
    }


def covered_word_positions(spans_by_doc):
    return {
        (doc_id, pos)
        for doc_id, spans in spans_by_doc.items()
        for span in spans
        for pos in range(*span)
    }


def brute_force_duplicate_words(rows, rule):
    """Return the (doc_id, word position) sets for exact duplicate passages and for sufficiently similar ones."""
    shingle_index = defaultdict(set)
    exact = set()
    similar = set()
    seen = set()
    for doc_id, text in dict(normalize_rows(rows)).items():
        tokens = text.encode().lower().split()
        shingles = [
            tuple(tokens[start : start + rule.shingle_words])
            for start in range(len(tokens))
        ]
        passages = [
            tuple(shingles[start : start + rule.shingles])
            for start in range(len(tokens) - rule.words + 1)
        ]
        for start, passage in enumerate(passages):
            positions, query = [
                (doc_id, start + offset) for offset in range(rule.words)
            ], set(passage)
            if passage in seen:
                exact.update(positions)
            if any(
                len(query & other) / len(query | other) >= rule.similarity
                for other in shingle_index[passage[0]]
            ):
                similar.update(positions)
        seen.update(passages)
        for query in map(frozenset, passages):
            for shingle in query:
                shingle_index[shingle].add(query)
    return exact, similar


@given(
    st.lists(st.lists(st.integers(1, 6), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_every_passage_is_in_one_window_with_its_min_hash(texts, length):
    tokens = RaggedArray(
        mix64(np.array(sum(texts, []), np.uint64)),
        lengths_to_offsets([len(text) for text in texts]),
    )
    rows = list(tokens)
    actual = [
        (row, start, rows[row][centre])
        for row, centre, first, last in WindowFinder(tokens, length)
        .windows(tokens.values)
        .T
        for start in range(first, last + 1)
    ]
    starts = [
        (row, start)
        for row, hashes in enumerate(rows)
        for start in range(len(hashes) - length + 1)
    ]
    assert sorted(actual) == [
        (row, start, rows[row][start : start + length].min()) for row, start in starts
    ]


def test_removes_injected_duplicate_passages_among_edge_case_rows(documents):
    passage = words(200, "shared")
    edited = [*passage[:100], "changed", *passage[101:]]

    def make_padded_row(doc_id, body):
        return (
            doc_id,
            f"{make_text(30, doc_id)}\n{' '.join(body)}  {make_text(20, -doc_id)}",
        )

    rows = make_edge_case_rows() + [
        make_padded_row(1, passage),
        make_padded_row(2, passage[10:60]),
        make_padded_row(3, passage[10:59]),
        make_padded_row(4, edited),
        make_padded_row(5, [word.replace("k", "K") for word in passage]),
        make_padded_row(6, words(60, "inner") * 2),
        (2000, " ".join(dict(make_edge_case_rows())[1008].split()[70_000:90_000])),
    ]
    docs_df = documents(rows)
    passages_df = find_duplicate_passages(docs_df)
    assert collect_spans(passages_df) == {
        2: [(30, 80)],
        4: [(30, 230)],
        5: [(30, 230)],
        2000: [(0, 20_000)],
        2**63 - 1: [(0, 60)],
    }
    deduped_df = remove_passages(docs_df, passages_df)
    trimmed = {
        doc_id: f"{make_text(30, doc_id)}\n{make_text(20, -doc_id)}"
        for doc_id in (2, 4, 5)
    }
    assert deduped_df.columns == docs_df.columns and deduped_df.count() == len(rows)
    assert dict(collect_tuples(deduped_df.select("doc_id", "text"))) == dict(
        rows
    ) | trimmed | {2000: "", 2**63 - 1: ""}


def test_matches_copy_with_omitted_words_but_not_surrounding_text(documents):
    rows, expected = [], {}
    for case, (before, omitted, after) in enumerate(
        [(49, 1, 49), (48, 1, 12), (30, 1, 30), (48, 3, 48)]
    ):
        passage = words(before + omitted + after, f"omission {case}")
        for doc_id, body in enumerate(
            [passage, passage[:before] + passage[-after:]], 2 * case + 1
        ):
            rows.append(
                (
                    doc_id,
                    f"{make_text(30, doc_id)} {' '.join(body)} {make_text(20, -doc_id)}",
                )
            )
        expected[doc_id] = [(30, 30 + before + after)]
    assert collect_spans(find_duplicate_passages(documents(rows))) == expected


def test_finds_all_exact_duplicates_when_every_shingle_occurs_earlier(documents):
    rng = random.Random(0)
    rule = PassageMatchRule(words=14, shingle_words=3)
    texts = [rng.choices("abcd", k=rng.randrange(80)) for _ in range(40)]
    for _ in range(30):
        texts.append(
            rng.choices("abcd", k=5)
            + rng.choice(texts)[3:20]
            + rng.choices("abcd", k=5)
        )
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    exact, similar = brute_force_duplicate_words(rows, rule)
    assert (
        exact
        and exact
        <= covered_word_positions(
            collect_spans(find_duplicate_passages(documents(rows), rule))
        )
        <= similar
    )


def test_non_matching_first_candidate_does_not_mask_later_match(documents):
    passage = words(120, "shared")
    phrases = [" ".join(passage[start : start + 20]) for start in range(0, 110, 10)]
    rows = [
        (doc_id, f" {make_text(3, doc_id)} ".join(phrases)) for doc_id in range(1, 41)
    ]
    rows += [
        (50, " ".join(passage)),
        (51, " ".join([*passage[:40], "x", *passage[41:80], "y", *passage[81:]])),
    ]
    actual = collect_spans(find_duplicate_passages(documents(rows)))
    assert actual == {51: [(0, 120)]}


def test_spans_in_edited_copies_match_all_pairs_comparison(documents):
    rng = random.Random(0)
    rule = PassageMatchRule(words=30, shingle_words=3, collisions=1)
    texts = [words(70, "base") + words(6, "refrain") * 3]
    for doc_id in range(1, 60):
        text = list(rng.choice(texts))
        for edit in range(rng.randrange(4)):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randrange(2)] = words(rng.randrange(2), (doc_id, edit))
        texts.append(text)
    rng.shuffle(texts)

    seen, duplicate_positions = set(), set()
    for doc_id, text in enumerate(texts):
        shingles = [
            tuple(text[start : start + rule.shingle_words])
            for start in range(len(text))
        ]
        passages = [
            frozenset(shingles[start : start + rule.shingles])
            for start in range(len(text) - rule.words + 1)
        ]
        for (start, passage), other in product(enumerate(passages), seen):
            if len(passage & other) / len(passage | other) >= rule.similarity:
                shared = [
                    pos
                    for pos in range(start, start + rule.shingles)
                    if shingles[pos] in other
                ]
                duplicate_positions.update(
                    (doc_id, pos)
                    for pos in range(shared[0], shared[-1] + rule.shingle_words)
                )
        seen.update(passages)
    windows = (
        {(doc_id, pos + offset) for offset in range(rule.words)}
        for doc_id, pos in duplicate_positions
    )
    expected = set().union(
        *(window for window in windows if window <= duplicate_positions)
    )
    docs_df = documents(list(enumerate(map(" ".join, texts))))
    assert (
        expected
        and covered_word_positions(
            collect_spans(find_duplicate_passages(docs_df, rule))
        )
        == expected
    )


def test_splitting_bucket_into_tiles_does_not_change_spans(documents, monkeypatch):
    rng = random.Random(1)
    rule = PassageMatchRule(words=30, shingle_words=3, collisions=1)
    texts = [words(90, "base")]
    for doc_id in range(1, 50):
        texts.append(list(rng.choice(texts)))
        for replacement in words(3, doc_id):
            texts[-1][rng.randrange(90)] = replacement
    rng.shuffle(texts)
    docs_df = documents(list(enumerate(map(" ".join, texts))))
    expected = collect_spans(find_duplicate_passages(docs_df, rule))
    monkeypatch.setattr(
        passage_dedup,
        "search_pieces",
        partial(passage_search.search_pieces, earliest=1, tile_rows=7),
    )
    assert (
        expected and collect_spans(find_duplicate_passages(docs_df, rule)) == expected
    )


def test_comparison_count_is_linear_in_group_size(monkeypatch):
    group_size = 300
    comparison_counts = []
    original_compare = passage_search._compare

    def counting_compare(probes, candidates, rule):
        comparison_counts.append(len(probes))
        return original_compare(probes, candidates, rule)

    def make_piece(doc_id, is_probe):
        shingles = np.arange(100, dtype=np.uint64)
        shingles[47:53] += 1000 * (doc_id + 1)
        content = dict(start=0, shingles=mix64(shingles).tobytes(), cut=bytes(104))
        return dict(piece=doc_id, doc_id=doc_id, seeks=is_probe, tile=0, **content)

    monkeypatch.setattr(passage_search, "_compare", counting_compare)
    group = pa.Table.from_pylist(
        [make_piece(*member) for member in product(range(group_size), (True, False))]
    )
    actual = passage_search._search_tiles(group, PassageMatchRule()).to_pylist()
    expected = [
        (doc_id, *span)
        for doc_id in range(1, group_size)
        for span in [(0, 51), (53, 104)]
    ]
    assert [(row["doc_id"], row["start"], row["end"]) for row in actual] == expected
    assert sum(comparison_counts) < group_size


@given(
    st.lists(
        st.lists(st.integers(1, 9), min_size=6, max_size=30), min_size=1, max_size=4
    )
)
def test_min_distinct_shingle_count_matches_brute_force(pieces):
    shingles = RaggedArray(
        mix64(np.array(sum(pieces, []), np.uint64)),
        lengths_to_offsets([len(piece) for piece in pieces]),
    )
    expected = [
        min(len(set(piece[start : start + 6])) for start in range(len(piece) - 5))
        for piece in pieces
    ]
    assert (
        passage_search._count_min_distinct_shingles(
            shingles, PassageMatchRule(words=10)
        ).tolist()
        == expected
    )


def test_empty_table(documents):
    docs_df = documents([])
    assert remove_passages(docs_df, find_duplicate_passages(docs_df)).collect() == []


def test_sample_documents(spark, samples, sample_rows):
    result_df = queries.texts_without_repeats(spark, samples / "sf0.001")
    exact, similar = brute_force_duplicate_words(sample_rows, PassageMatchRule())
    actual = covered_word_positions(collect_spans(result_df))
    assert exact <= actual <= similar and len(actual) > 0.95 * len(similar)
    total_word_counts = {
        row.doc_id: len(row.text.split()) + row.n_removed_words
        for row in result_df.collect()
    }
    assert total_word_counts == {
        doc_id: len(text.split()) for doc_id, text in sample_rows
    }
