"""Iterative graph algorithms on DataFrames. Edges are ``(src, dst)``; nodes are ``node``.

Each algorithm runs to convergence. Iterations are checkpointed to shared storage, which truncates
lineage, tolerates executor loss, and lets the planner detect when a join side has become small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.frames import symmetrize_pairs
from reviewmart.operators.merge import unmatched
from reviewmart.operators.skew import lookup_join, plurality_vote
from reviewmart.sources.scratch import read_scratch_tables, save


def find_k_core(pairs: DataFrame, left: str, right: str, k: int) -> DataFrame:
    """Return the bipartite k-core: the largest subset of pairs in which every node has degree >= ``k``.

    ``pairs`` must be distinct. Pairs and initial degrees are written once. Each iteration follows only
    the edges of nodes whose degree just dropped below ``k``, and writes only the degrees that change.
    """
    pairs = save(pairs).rows
    node_ids = {
        side: F.concat(F.lit(f"{side_idx}"), side)
        for side_idx, side in enumerate((left, right))
    }
    edges = symmetrize_pairs(
        pairs.select(node_ids[left].alias("node"), node_ids[right].alias("other")),
        "node",
        "other",
    )
    degrees = (
        edges.groupBy("node")
        .agg(F.count("*").alias("degree"))
        .withColumn("falls", F.col("degree") < k)
    )
    checkpoints = [save(degrees, fallen=F.count_if("falls"))]
    while checkpoints[-1].totals["fallen"]:
        pruned_edges = lookup_join(
            edges, checkpoints[-1].rows.filter("falls"), "node", "left_semi"
        )
        decrements = pruned_edges.groupBy(F.col("other").alias("node")).agg(
            F.count("*").alias("lost")
        )
        updated_degrees = (
            read_scratch_tables(checkpoints)
            .join(decrements, "node")
            .groupBy("node", "lost")
            .agg(F.min("degree").alias("before"))
            .filter(F.col("before") >= k)
            .selectExpr(
                "node", "before - lost AS degree", f"before - lost < {k} AS falls"
            )
        )
        checkpoints.append(save(updated_degrees, fallen=F.count_if("falls")))

    pruned_nodes = read_scratch_tables(checkpoints).filter("falls")
    core = pairs
    for node_id in node_ids.values():
        core = lookup_join(
            core.withColumn("node", node_id), pruned_nodes, "node", "left_anti"
        )
    return core.select(*pairs.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge; ``component`` is a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with
    the smallest hash among itself and its neighbours. The graph shrinks by a constant factor per
    iteration, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    """
    edges = symmetrize_pairs(edges, "src", "dst")
    mappings: list[DataFrame] = []
    while True:
        hashed_src, hashed_dst = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(mappings))).alias("draw"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("src", "dst")
        )
        representatives = edges.groupBy("src").agg(
            F.min(F.least(hashed_src, hashed_dst))["node"].alias("host")
        )
        mapped_edges = lookup_join(
            lookup_join(edges, representatives, "src"),
            representatives.toDF("dst", "other_host"),
            "dst",
        )
        is_cross_edge = F.col("host") != F.col("other_host")
        checkpoint = save(
            mapped_edges.select("src", "host", "other_host").distinct(),
            left=F.count_if(is_cross_edge),
        )
        mappings.append(
            checkpoint.rows.selectExpr("src AS node", "host AS component").distinct()
        )
        if not checkpoint.totals["left"]:
            break
        edges = checkpoint.rows.filter(is_cross_edge).selectExpr(
            "host AS src", "other_host AS dst"
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "later"), "component"
        )
        components = joined.selectExpr(
            "node", "coalesce(later, component) AS component"
        )
    return components


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 9e-4,
    checkpoint_interval: int = 6,
) -> DataFrame:
    """Return PageRank as ``(node, score)``, normalized to mean 1, with relative error at most ``tolerance``.

    Dangling nodes distribute their score across all nodes, which scales every score equally. They
    are therefore ignored while summing ``1 + A 1 + A A 1 + ...``, and the sum is normalized once at
    the end. The truncation error is at most the last term's largest entry times the true score.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    weights = edges.groupBy("src").agg((damping / F.count("*")).alias("share"))
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0D AS share")
    transitions = save(lookup_join(edges, weights, "src").unionByName(self_loops)).rows
    agg_exprs = [
        F.expr("1 + sum(share * total) AS total"),
        F.expr("sum(share * term) AS term"),
    ]

    series = nodes.selectExpr("node AS src", "1D AS total", "1D AS term")
    checkpoint = None
    while checkpoint is None or (checkpoint.totals["last_term"] or 0) > tolerance:
        for _ in range(checkpoint_interval):
            series = (
                transitions.join(series, "src")
                .groupBy(F.expr("dst AS src"))
                .agg(*agg_exprs)
            )
        prev_checkpoint = checkpoint
        checkpoint = save(series, last_term=F.max("term"), mean=F.avg("total"))
        series = checkpoint.rows
        if prev_checkpoint:
            prev_checkpoint.discard()
    score = F.col("total") / (checkpoint.totals["mean"] or 1)
    return series.select(F.col("src").alias("node"), score.alias("score"))


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, label, distance)`` for every node reachable from a seed over undirected edges.

    Nodes are visited breadth-first, and each takes the most common label among its labelled neighbours.
    A frontier's neighbours are in the previous, current or next frontier, so each iteration reads
    only the last two.
    """
    # Drop edges into seeds: most edges connect two seeds and cannot propagate a label.
    edges_to_unlabelled = unmatched(
        symmetrize_pairs(edges, "src", "dst"), seeds.selectExpr("node AS dst"), ["dst"]
    )
    neighbours = save(edges_to_unlabelled.distinct()).rows
    frontiers = [save(seeds.withColumn("distance", F.lit(0)), size=F.count("*"))]
    while frontiers[-1].totals["size"]:
        next_frontier = (
            lookup_join(
                neighbours,
                frontiers[-1].rows.withColumnRenamed("node", "src"),
                "src",
                "inner",
            )
            .groupBy(F.col("dst").alias("node"), "label")
            .count()
            .join(
                read_scratch_tables(frontiers[-2:]).select("node"), "node", "left_anti"
            )
            .groupBy("node")
            .agg(
                plurality_vote("label", "count").alias("label"),
                F.lit(len(frontiers)).alias("distance"),
            )
        )
        frontiers.append(save(next_frontier, size=F.count("*")))
    return read_scratch_tables(frontiers)
