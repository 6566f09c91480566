"""Test graph partitioning, and check nearest-neighbour search against brute-force k-NN."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reviewmart.llm import queries
from reviewmart.llm.graph_partition import balanced_partition, neighbour_graph
from reviewmart.llm.neighbours import build_index, search
from tests.compare import collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.standard_normal((8, 16))[
        np.arange(count) % 8
    ] + 0.3 * rng.standard_normal((count, 16))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_knn(vectors: dict[int, np.ndarray], query_ids, k=5):
    ids = np.array(list(vectors))
    embeddings = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        query = np.array(vectors[query_id], np.float64)
        scores = (embeddings * query).sum(axis=1) / (
            np.linalg.norm(embeddings, axis=1) * np.linalg.norm(query)
        )
        top_k = [row for row in np.lexsort([ids, -scores]) if ids[row] != query_id][:k]
        for rank, row in enumerate(top_k, 1):
            yield query_id, rank, ids[row], pytest.approx(scores[row], abs=1e-14)


def recall(actual, expected) -> float:
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    assert len(actual) == len(expected_pairs)
    return len(
        expected_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(expected_pairs)


def test_partitions_are_balanced_and_colocate_neighbours():
    neighbours = neighbour_graph(make_clustered_vectors(700), 10)
    partition_ids = balanced_partition(neighbours, 7)
    assert np.bincount(partition_ids).tolist() == [100] * 7
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.75


def test_clustered_vectors_need_few_probes(frame, session):
    vectors = dict(enumerate(make_clustered_vectors(2000)))
    vectors_df = frame(
        VECTOR_SCHEMA,
        [(vec_id, list(vector)) for vec_id, vector in vectors.items()],
        session,
    )
    index = build_index(vectors_df, sample_size=1000)
    assert (
        sum(index.part_sizes) == 2000
        and index.probes < len(index.part_sizes) / 4
        and index.recall >= 0.97
    )
    actual = collect_tuples(search(index, vectors_df.filter("vec_id % 10 = 0")))
    assert recall(actual, brute_force_knn(vectors, range(0, 2000, 10))) >= 0.9


def test_tiled_search_handles_ties_and_edge_case_rows(frame, session):
    vectors = dict(enumerate(make_clustered_vectors(120)))
    vectors |= {vec_id: vectors[0] for vec_id in range(200, 260)}
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [1.0] * 3,
        *([value] + [1.0] * 15 for value in (None, np.nan, -np.inf)),
    ]
    rows = [(vec_id, list(vector)) for vec_id, vector in vectors.items()]
    rows = frame(
        VECTOR_SCHEMA,
        [*rows, *rows[:9], (None, rows[1][1]), *enumerate(invalid_vectors, 300)],
        session,
    )
    rows = rows.withColumns(
        {name: F.lit("clash") for name in ("part", "score", "rank", "query_id")}
    )
    index = build_index(rows)
    result_df = search(replace(index, probes=len(index.part_sizes)), rows, tile_rows=40)
    assert sorted(collect_tuples(result_df)) == list(brute_force_knn(vectors, vectors))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors(frame, session, count):
    vectors = dict(enumerate(make_clustered_vectors(count)))
    vectors_df = frame(
        VECTOR_SCHEMA,
        [(vec_id, list(vector)) for vec_id, vector in vectors.items()],
        session,
    )
    assert sorted(collect_tuples(search(build_index(vectors_df), vectors_df))) == list(
        brute_force_knn(vectors, vectors)
    )


def test_recall_on_sample_embeddings(spark, samples):
    table = pq.read_table(samples / "sf0.1" / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    actual = collect_tuples(queries.nearest_embeddings(spark, samples / "sf0.1"))
    assert (
        recall(
            actual,
            brute_force_knn(
                vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
            ),
        )
        >= 0.9
    )
