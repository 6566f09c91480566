"""Exact top-k co-reviewed products, ranked by the number of shared reviewers.

A self-join on reviewer is quadratic in each reviewer's product count, which is infeasible for a
bulk account that reviewed half the catalogue. The heaviest reviewers are therefore excluded from
the self-join. Instead, each product gets a bitmask of its heavy reviewers, and their contribution
to a pair's count is the popcount of the bitwise AND of the two masks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.operators.frames import symmetrize_pairs, union_all
from reviewmart.operators.metrics import get_most_frequent
from reviewmart.operators.skew import salted_join, lookup_join, get_top_k_per_group
from reviewmart.sources.scratch import save

_MASK_BITS = 62
_PAIR_KEYS = ("asin", "other_asin")


def top_co_reviewed(facts: DataFrame, k: int = 5, busy_above: int = 500) -> DataFrame:
    """Return each product's top ``k`` neighbours, with shared reviewer counts and Jaccard similarity.

    ``busy_above`` is the product count above which a reviewer is heavy. It affects performance
    only; every reviewer is counted in full. Heavy reviewers that do not fit in the bitmask go
    through the salted self-join, in tiles of ``busy_above`` products.
    """
    reviewer_products = save(facts.select("reviewerid", "asin").distinct()).rows
    top_reviewers = get_most_frequent(
        reviewer_products, "reviewerid", _MASK_BITS
    ).collect()
    heavy_reviewers = [
        row.reviewerid for row in top_reviewers if row.row_count > busy_above
    ]

    pair_counts = _count_pairs(
        reviewer_products.filter(~F.col("reviewerid").isin(heavy_reviewers)), busy_above
    )
    if heavy_reviewers:
        pair_counts = _add_heavy_reviewer_pairs(
            pair_counts, reviewer_products, heavy_reviewers, k, busy_above
        )
    top_pairs = _top_k_pairs(pair_counts, k)

    reviewer_counts = reviewer_products.groupBy("asin").agg(
        F.count("*").alias("reviewers")
    )
    return _join_product_columns(top_pairs, reviewer_counts).selectExpr(
        "asin",
        "place",
        "other_asin",
        "shared_reviewers",
        "shared_reviewers / (reviewers + other_reviewers - shared_reviewers) AS overlap",
    )


def _top_k_pairs(pair_counts: DataFrame, k: int) -> DataFrame:
    return get_top_k_per_group(
        pair_counts, ["asin"], [F.desc("shared_reviewers"), "other_asin"], k
    )


def _join_product_columns(pairs: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """Join per-product columns onto both sides of each pair."""
    other_lookup = product_lookup.toDF(
        *(f"other_{name}" for name in product_lookup.columns)
    )
    return lookup_join(
        lookup_join(pairs, product_lookup, "asin"), other_lookup, "other_asin"
    )


def _count_pairs(reviewer_products: DataFrame, tile_rows: int) -> DataFrame:
    other_products = reviewer_products.withColumnRenamed("asin", "other_asin")
    pairs = salted_join(
        reviewer_products, other_products, "reviewerid", tile_rows
    ).filter("asin < other_asin")
    return symmetrize_pairs(
        pairs.groupBy(*_PAIR_KEYS).agg(F.count("*").alias("shared_reviewers")),
        *_PAIR_KEYS,
    )


def _add_heavy_reviewer_pairs(
    pair_counts: DataFrame,
    reviewer_products: DataFrame,
    heavy_reviewers: Sequence[str],
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Add heavy reviewers to the counts, including top-k candidates that share only heavy reviewers.

    Such a pair is found in the block of its least active shared reviewer. Within that block,
    products with the same set of heavier reviewers form an equivalence group (``circle``), so only
    the first ``k + 1`` products of a group, its representatives, can reach the top ``k``.

    Each product is first scored against a few seed products that have the most heavy reviewers.
    Its ``k``-th best count so far is a lower bound (``floor``) used to prune groups with fewer
    reviewers. If a product would get the same candidates in many blocks, it is compared with all
    masks once, in a global block, instead.
    """
    bit_index = (
        F.array_position(F.lit(list(heavy_reviewers)), F.col("reviewerid")).cast("int")
        - 1
    )
    product_bits = reviewer_products.select("asin", bit_index.alias("bit")).filter(
        "bit >= 0"
    )
    masks = save(
        product_bits.groupBy("asin").agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask"))
    ).rows
    members = product_bits.join(masks, "asin").withColumn(
        "circle", F.expr("mask & (shiftleft(2L, bit) - 1)")
    )

    def count_shared_reviewers(*pair_dfs: DataFrame) -> DataFrame:
        base_counts = (
            union_all(pair_dfs)
            .filter("asin <> other_asin")
            .groupBy(*_PAIR_KEYS)
            .agg(F.zeroifnull(F.sum("shared_reviewers")).alias("ordinary"))
        )
        return _join_product_columns(base_counts, masks).selectExpr(
            *_PAIR_KEYS,
            "ordinary",
            "ordinary + coalesce(bit_count(mask & other_mask), 0) AS shared_reviewers",
        )

    seed_products = get_top_k_per_group(
        members, ["bit"], [F.bit_count("mask").desc(), "asin"], k + 1
    )
    seed_pairs = lookup_join(
        product_bits, seed_products.selectExpr("bit", "asin AS other_asin"), "bit"
    )
    top_pairs = save(
        _top_k_pairs(count_shared_reviewers(pair_counts, seed_pairs), k)
    ).rows
    lower_bounds = top_pairs.filter(F.col("place") == k).selectExpr(
        "asin", "shared_reviewers AS floor"
    )
    global_block = masks.selectExpr(
        "*", f"{_MASK_BITS} AS bit", f"mask | shiftleft(1L, {_MASK_BITS}) AS circle"
    )
    members = members.unionByName(global_block)
    representatives = save(
        get_top_k_per_group(members, ["circle"], ["asin"], k + 1)
    ).rows
    eligible = (
        members.join(lower_bounds, "asin", "left")
        .fillna(1, "floor")
        .filter("bit_count(circle) >= floor")
    )
    probes = save(_select_cheaper_candidate_groups(eligible, representatives)).rows

    overlap_order = [F.expr("bit_count(circle & other_circle)").desc(), "other_asin"]
    top_matches = get_top_k_per_group(
        contenders(probes, representatives, tile_rows), ["circle"], overlap_order, k + 1
    )
    candidates = lookup_join(
        probes, top_matches.select("circle", "other_asin"), "circle", "inner"
    )
    return count_shared_reviewers(
        top_pairs.selectExpr(*_PAIR_KEYS, "ordinary AS shared_reviewers"), candidates
    ).filter("shared_reviewers > 0")


def _select_cheaper_candidate_groups(
    members: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Keep each product's per-reviewer groups or its global group, whichever needs fewer comparisons."""
    is_global = F.col("bit") == _MASK_BITS
    saving = F.sum(F.when(is_global, -F.col("count")).otherwise(F.col("count"))).over(
        Window.partitionBy("asin")
    )
    with_costs = lookup_join(
        members, representatives.groupBy("bit").count(), "bit"
    ).withColumn("saving", saving)
    return with_costs.filter(is_global == (F.col("saving") > 0)).drop("count", "saving")


def contenders(
    probes: DataFrame, representatives: DataFrame, tile_rows: int
) -> DataFrame:
    """Join each group to the representatives in its reviewer block that could meet its lower bound."""
    groups = probes.groupBy("bit", "circle").agg(F.min("floor").alias("floor"))
    candidate_sizes = groups.selectExpr(
        "*", "explode(sequence(floor, bit + 1L)) AS size"
    )
    return salted_join(
        save(candidate_sizes.selectExpr("bit * 64L + size AS shelf", "circle")).rows,
        representatives.selectExpr(
            "bit * 64L + bit_count(circle) AS shelf",
            "circle AS other_circle",
            "asin AS other_asin",
        ),
        "shelf",
        tile_rows,
    )
