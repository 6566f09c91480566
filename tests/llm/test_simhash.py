"""Tests for SimHash fingerprints, edges and connected components against an all-pairs reference."""

from __future__ import annotations

import random
import re
import string

import pytest
from xxhash import xxh64_intdigest

from reviewmart.llm import queries
from reviewmart.llm.components import EDGE_SCHEMA, connected_components
from reviewmart.llm.simhash import group_fingerprints, find_near_duplicate_groups
from reviewmart.sources.scratch import save
from tests.compare import collect_tuples
from tests.llm.texts import make_edge_case_rows, normalize_rows, make_text


def reference_simhash(text: str) -> int:
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    simhashes: dict[int, int], distance: int
) -> dict[int, int]:
    components = {}
    for root_id in sorted(simhashes):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += [
                    other
                    for other in simhashes
                    if (simhashes[other] ^ simhashes[doc_id]).bit_count() <= distance
                ]
    return components


def brute_force_clusters(rows):
    simhashes = {
        doc_id: reference_simhash(text) for doc_id, text in normalize_rows(rows)
    }
    components = reference_connected_components(simhashes, 3)
    return [
        (doc_id, simhashes[doc_id], components[doc_id])
        for doc_id, _ in normalize_rows(rows)
    ]


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(3, 5000), (3, 12), (1, 2), (5, 5000)]
)
def test_finds_all_edges_even_in_oversized_buckets(frame, session, distance, cell_size):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(10)] + [0, 2**64 - 1]
    for i in range(500):
        flipped_bits = rng.sample(
            range(64 if i % 2 else 24), rng.randint(distance - 1, distance + 1)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    simhashes = dict(zip(rng.sample(range(-1000, 1000), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in simhashes.items()
    ]
    groups_df = group_fingerprints(
        frame("doc_id long, fingerprint long", signed_rows, session),
        distance,
        cell_size,
    )
    assert dict(
        collect_tuples(groups_df.select("doc_id", "component_id"))
    ) == reference_connected_components(simhashes, distance)


def test_fingerprint_variants_are_not_broadcast(frame, broadcasts):
    fingerprints_df = save(
        frame("doc_id long, fingerprint long", [(1, 0), (2, 2**40 + 3), (3, -1)])
    ).rows
    groups_df = group_fingerprints(fingerprints_df, 3)
    assert dict(collect_tuples(groups_df.select("doc_id", "component_id"))) == {
        1: 1,
        2: 1,
        3: 3,
    }
    assert not [
        plan for plan in broadcasts if "wildcard" in plan and "Join" not in plan
    ]


def test_connected_components_of_chain_and_star_graphs_across_tasks(frame, session):
    chain = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (node, 100) for node in range(101, 200)
    ]
    parents_df = connected_components(
        frame(EDGE_SCHEMA, edges, session), len(edges), links_per_task=50
    )
    assert sorted(collect_tuples(parents_df)) == [
        (node, node // 100 * 100) for node in [*range(1, 40), *range(101, 200)]
    ]


def test_edge_case_rows(documents):
    text = make_text(3000, "base")
    rows = make_edge_case_rows() + [
        (1, text),
        (2, f"{text} more"),
        (3, "Two\x0bWORDS"),
        (4, "two words"),
    ]
    rows += [(5, "É"), (6, "é")]
    actual = sorted(collect_tuples(find_near_duplicate_groups(documents(rows))))
    assert [
        (doc_id, simhash % 2**64, root_id) for doc_id, simhash, root_id in actual
    ] == brute_force_clusters(rows)
    assert [root_id for _, _, root_id in actual[1:10]] == [
        1,
        1,
        3,
        3,
        5,
        6,
        1001,
        1001,
        1001,
    ]


def test_empty_table(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_sample_documents(spark, samples, sample_rows):
    expected = [
        (doc_id, f"{simhash:016x}", root_id)
        for doc_id, simhash, root_id in brute_force_clusters(sample_rows)
    ]
    assert (
        sorted(collect_tuples(queries.near_duplicates(spark, samples / "sf0.001")))
        == expected
    )
