"""Approximate nearest neighbour search by cosine similarity using learned partitions (Dong et al., 2020).

The k-NN graph of a sample is split into balanced partitions, and a small network is trained to
predict a vector's partition. It assigns each row to its most likely partition and routes each query
to several.

Inputs need an integer ``vec_id`` and an ``embedding``. Rows with a null id are dropped, as are vectors
that are null, all zero, contain null or non-finite values, or differ from the most common dimension.
Rows are deduplicated, and other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.cosine import Vectors, top_k_by_cosine
from reviewmart.llm.graph_partition import balanced_partition, neighbour_graph
from reviewmart.llm.network import Network, fit_network
from reviewmart.llm.tasks import Columns, map_batches, get_shuffle_partitions
from reviewmart.operators.skew import get_top_k_per_group
from reviewmart.sources.scratch import save

_GRAPH_DEGREE = 10
_SAMPLE_ROWS_PER_PART = 16
_HIDDEN_UNITS = 128
_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_CELL_KEYS = ["part", "row_tile", "query_tile"]


@dataclass(frozen=True)
class LearnedIndex:
    """The valid rows with their partition id (``part``), the router, and the number of partitions to probe.

    ``recall`` is the fraction of true neighbours found for held-out queries with that many probes.
    """

    rows: DataFrame
    dimensions: int
    router: Network | None
    part_sizes: tuple[int, ...]
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    sample_size: int = 16_000,
    holdout_size: int = 500,
) -> LearnedIndex:
    """Fit the partitions on a hash-based sample of at most ``sample_size`` rows, then index every row.

    Up to ``holdout_size`` additional rows are used as queries in a brute-force search of all rows.
    The probe count is the smallest that achieves ``target_recall`` on their ``k`` nearest neighbours.
    """
    length_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions, num_rows = length_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    valid_df = _deduplicate_vectors(vectors, dimensions)
    if not num_rows:
        return LearnedIndex(valid_df.withColumn("part", F.lit(0)), 0, None, (), 0, 1.0)

    sample_df = valid_df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        sample_size + holdout_size
    )
    sample = Vectors.from_arrow(sample_df.toArrow())
    num_holdout = min(holdout_size, len(sample) // 5)
    num_partitions = max(
        min(round(num_rows**0.5), (len(sample) - num_holdout) // _SAMPLE_ROWS_PER_PART),
        1,
    )
    router = _fit_router(sample[num_holdout:].units, num_partitions)
    indexed_df = save(_route(valid_df, router, 1)).rows
    index = LearnedIndex(
        indexed_df,
        dimensions,
        router,
        _partition_sizes(indexed_df, num_partitions),
        num_partitions,
        1.0,
    )
    return (
        _tune_probes(index, sample[:num_holdout], k, target_recall)
        if num_holdout
        else index
    )


def search(
    index: LearnedIndex, queries: DataFrame, k: int = 5, tile_rows: int = 20_000
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` approximate nearest neighbours.

    Self-matches are excluded. ``score`` is the exact cosine similarity in double precision, and ties
    go to the smaller id. Each partition's rows and queries are hash-bucketed into tiles of about
    ``tile_rows`` rows, and a task compares one row tile with one query tile at a time.
    """
    spark = queries.sparkSession
    if index.router is None:
        return _rank_top_k(spark.createDataFrame([], _PAIR_SCHEMA), k)
    routed_df = _route(
        _deduplicate_vectors(queries, index.dimensions), index.router, index.probes
    )
    num_row_tiles, num_query_tiles = (
        F.lit([size // tile_rows + 1 for size in sizes])[F.col("part")]
        for sizes in (
            index.part_sizes,
            _partition_sizes(routed_df, len(index.part_sizes)),
        )
    )

    def salt_and_replicate(
        df: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> DataFrame:
        salted_df = df.withColumn(
            salt_col, F.pmod(F.xxhash64("vec_id"), num_salts).cast("int")
        )
        replicated_df = salted_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        return replicated_df.repartition(get_shuffle_partitions(spark), *_CELL_KEYS)

    def rerank(query_tile: pa.Table, row_tile: pa.Table) -> pa.Table:
        query_tile = Vectors.from_arrow(query_tile)
        row_tile = Vectors.from_arrow(row_tile)
        query_indices, row_indices, scores = top_k_by_cosine(query_tile, row_tile, k)
        return pa.table(
            {
                "query_id": query_tile.ids[query_indices],
                "vec_id": row_tile.ids[row_indices],
                "score": scores,
            }
        )

    query_df = salt_and_replicate(
        routed_df, "query_tile", num_query_tiles, "row_tile", num_row_tiles
    )
    indexed_df = salt_and_replicate(
        index.rows, "row_tile", num_row_tiles, "query_tile", num_query_tiles
    )
    return _rank_top_k(
        query_df.groupBy(*_CELL_KEYS)
        .cogroup(indexed_df.groupBy(*_CELL_KEYS))
        .applyInArrow(rerank, _PAIR_SCHEMA),
        k,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        is_finite
        & F.exists("embedding", lambda value: value != 0)
        & F.col("vec_id").isNotNull()
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _fit_router(unit_vectors: np.ndarray, num_partitions: int) -> Network:
    """Train on soft labels that include neighbours' partitions, which rank later probes better than hard labels."""
    neighbours = neighbour_graph(unit_vectors, _GRAPH_DEGREE)
    partition_ids = balanced_partition(neighbours, num_partitions)
    row_indices = np.arange(len(unit_vectors))
    targets = np.zeros((len(unit_vectors), num_partitions), np.float32)
    np.add.at(
        targets,
        (row_indices[:, None], partition_ids[neighbours]),
        0.5 / neighbours.shape[1],
    )
    targets[row_indices, partition_ids] += 0.5
    return fit_network(unit_vectors, targets, _HIDDEN_UNITS)


def _rank_partitions(router: Network, vectors: Vectors) -> np.ndarray:
    return np.argsort(-router.logits(vectors.units), axis=1, kind="stable")


def _route(vectors: DataFrame, router: Network, num_probes: int) -> DataFrame:
    """Explode each vector into one row for each of its ``num_probes`` most likely partitions."""

    def route_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        partition_ids = _rank_partitions(router, Vectors.from_arrow(batch))[
            :, :num_probes
        ].astype(np.int32)
        yield {
            "vec_id": batch["vec_id"],
            "embedding": batch["embedding"],
            "parts": list(partition_ids),
        }

    schema = f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, parts array<int>"
    return map_batches(vectors, route_batch, schema).select(
        "vec_id", "embedding", F.explode("parts").alias("part")
    )


def _partition_sizes(df: DataFrame, num_partitions: int) -> tuple[int, ...]:
    counts = dict(df.groupBy("part").count().collect())
    return tuple(counts.get(partition_id, 0) for partition_id in range(num_partitions))


def _tune_probes(
    index: LearnedIndex, queries: Vectors, k: int, target_recall: float
) -> LearnedIndex:
    def find_exact_neighbours(batch: pa.RecordBatch) -> Iterator[Columns]:
        query_indices, row_indices, scores = top_k_by_cosine(
            queries, Vectors.from_arrow(batch), k
        )
        neighbours = batch.take(row_indices)
        yield {
            "query_id": query_indices,
            "vec_id": neighbours["vec_id"],
            "score": scores,
            "part": neighbours["part"],
        }

    scored_pairs = map_batches(
        index.rows, find_exact_neighbours, f"{_PAIR_SCHEMA}, part int"
    )
    ground_truth = get_top_k_per_group(
        scored_pairs, ["query_id"], [F.desc("score"), "vec_id"], k
    ).toArrow()
    partition_ranks = np.argsort(_rank_partitions(index.router, queries), axis=1)
    required_probes = (
        partition_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["part"].to_numpy()
        ]
        + 1
    )
    num_probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return replace(
        index, probes=num_probes, recall=float(np.mean(required_probes <= num_probes))
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    top_k_df = get_top_k_per_group(pairs, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")
