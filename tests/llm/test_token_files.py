"""Exact round-trip tests for encoding, grammar compression and token files."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewmart.llm import queries
from reviewmart.llm.arrays import stable_order
from reviewmart.llm.grammar import compress, pack_bits, unpack_bits
from reviewmart.llm.token_files import read_token_files, write_token_files
from reviewmart.llm.tokens import ID_TYPE, Encoder
from tests.compare import collect_tuples
from tests.llm.texts import make_edge_case_rows, normalize_rows, make_text

# Fragments that could produce a token spanning a split between words.
TEXT_FRAGMENTS = [*" \n\t\u00a0\u2003\x85'té1.,!", "  ", "\n\n", "\r\n", "'s", "The"]
TEXT_STRATEGY = (
    st.none()
    | st.text(max_size=10)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)


@settings(max_examples=400)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [library_ids(text) for text in texts]


def test_special_tokens_and_other_tokenizers(encoder, library_ids):
    text = "One  <|endoftext|> Two."
    assert encoder.encode(pa.array([text])).values.tolist() == library_ids(text)
    literal_encoder = Encoder.load(queries.TOKENIZER_FILE, 50256, specials_as_text=True)
    assert literal_encoder.encode(pa.array([text])).values.tolist().count(50256) == 1
    word_bpe_encoder = Encoder.load("word_bpe_49k.json", 0)
    expected = (
        Tokenizer.from_str(word_bpe_encoder.definition)
        .encode("One two.", add_special_tokens=False)
        .ids
    )
    assert word_bpe_encoder.encode(pa.array(["One two."])).values.tolist() == [
        *expected,
        0,
    ]


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 20)), max_size=40), st.data()
)
def test_grammar_extracts_original_ids_for_any_range(runs, data):
    ids = np.array([symbol for symbol, count in runs for _ in range(count)], ID_TYPE)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    grammar = compress(ids, least_gain=0)
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, end).tolist() == ids[start:end].tolist()


def test_repeated_sequence_compresses_to_nested_rules():
    grammar = compress(np.tile(np.arange(500), 16))
    assert (
        len(grammar.sequence) <= 16
        and len(grammar.rules) < 520
        and grammar.lengths.max() >= 500
    )


def test_rare_pairs_are_sorted_only_once_across_passes(monkeypatch):
    sizes = []
    monkeypatch.setattr(
        "reviewmart.llm.grammar.stable_order",
        lambda keys: sizes.append(len(keys)) or stable_order(keys),
    )
    ids = np.concatenate([np.arange(1000, 21_000), np.tile(np.arange(100), 8)])
    assert compress(ids, least_gain=0).extract(0, len(ids)).tolist() == ids.tolist()
    assert len(sizes) > 5 and sum(sizes) < 1.2 * len(ids)


@given(st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), max_size=20))
def test_bit_packing(values):
    assert unpack_bits(pack_bits(np.array(values, np.int64))).tolist() == values


def stored(rows, library_ids):
    encoded_docs = [
        (doc_id, np.array(library_ids(text), ID_TYPE))
        for doc_id, text in normalize_rows(rows)
    ]
    offsets = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, ids), offset in zip(encoded_docs, offsets)
    ]


def test_reads_all_or_selected_documents(
    session, documents, encoder, library_ids, tmp_path
):
    rows = make_edge_case_rows() + [
        (doc_id, make_text(40, doc_id % 7)) for doc_id in range(60)
    ]
    write_token_files(documents(rows), encoder, str(tmp_path), shard_bytes=3000)
    expected = stored(rows, library_ids)
    assert sorted(collect_tuples(read_token_files(session, str(tmp_path)))) == expected
    selected_df = read_token_files(session, str(tmp_path), [3, 4, 6, 1002, 5555])
    assert sorted(collect_tuples(selected_df)) == [
        row for row in expected if row[0] in (3, 4, 6, 1002)
    ]


def test_empty_table(session, documents, encoder, tmp_path):
    write_token_files(documents([]), encoder, str(tmp_path))
    assert read_token_files(session, str(tmp_path)).collect() == []


def test_sample_documents(spark, samples, sample_rows, library_ids):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in stored(sample_rows, library_ids)
    ]
    assert (
        sorted(collect_tuples(queries.stored_token_ids(spark, samples / "sf0.001")))
        == expected
    )
