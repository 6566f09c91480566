"""Iterative connected components over integer node ids, with task-local contraction in each iteration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.tasks import configure_workers
from reviewmart.operators.skew import lookup_join
from reviewmart.sources.scratch import save

EDGE_SCHEMA = "node long, parent long"


def stars(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce edges to a star forest, linking each non-root ``node`` to the minimum id in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}


def connected_components(
    edges: DataFrame, num_edges: int, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, parent)`` rows mapping each non-root node to the minimum id in its component.

    ``edges`` has roughly ``num_edges`` rows of ``(node, parent)``, each with the smaller id as parent.
    Each iteration hash-partitions the edges by node, which spreads high-degree parents across partitions.
    It reduces each partition with :func:`stars`, then repoints each edge to its grandparent (pointer jumping).
    There is one partition per core, or more if partitions would exceed ``links_per_task`` edges.
    """
    configure_workers(edges.sparkSession)

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.table(stars(group["node"].to_numpy(), group["parent"].to_numpy()))

    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_edges // links_per_task + 1, num_cores)
    previous = None
    while True:
        bucketed = edges.withColumn(
            "group", F.pmod(F.xxhash64("node"), F.lit(num_partitions)).cast("int")
        )
        grouped = bucketed.repartitionById(num_partitions, "group").groupBy("group")
        reduced = save(grouped.applyInArrow(reduce_group, EDGE_SCHEMA))
        grandparents = reduced.rows.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("above")
        )
        updated = (
            lookup_join(reduced.rows, grandparents, "parent")
            .groupBy("node")
            .agg(
                F.collect_set(F.coalesce("above", "parent")).alias("parents"),
                F.count("above").alias("moves"),
            )
        )
        checkpoint = save(
            updated, unsettled=F.count_if(F.expr("moves > 0 OR size(parents) > 1"))
        )
        for stale_table in filter(None, (reduced, previous)):
            stale_table.discard()
        edges = checkpoint.rows.select("node", F.explode("parents").alias("parent"))
        previous = checkpoint
        if not checkpoint.totals["unsettled"]:
            return edges
