"""Product recommendations by implicit-feedback matrix factorization (Hu, Koren and Volinsky, 2008).

The model is fitted on every reviewer-product interaction, without generating product-product pairs.
Factors are non-negative, so each measures the strength of a latent preference. Products are sorted into
buckets (the ``shelf`` column) by descending factor norm plus popularity. Each user's search stops once no
remaining product can enter their top k, so the result is the same as scoring the whole catalogue.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.learning.vectors import dot
from reviewmart.operators.skew import (
    RangePartitionedWindow,
    lookup_join,
    get_top_k_per_group,
)
from reviewmart.sources.scratch import ScratchTable, save

# ALS alpha: the extra confidence given to an observed interaction over an unobserved one.
_CONFIDENCE = 10.0
_PENALTY = 2.0
# The factors do not capture global popularity, so add each product's share of all reviewers with this weight.
_POPULARITY_WEIGHT = 3.0

_USERS_PER_TILE = 4096
_USER_BATCH_SIZE = 256
# Widen upper bounds by this factor, since bounds and scores have different rounding errors.
_ROUNDING_MARGIN = 1 + 1e-6
_SCORE_SCHEMA = "person long, rank long, score double"


def recommend(
    facts: DataFrame,
    k: int = 10,
    num_factors: int = 48,
    shelf: int = 2048,
    max_iter: int = 6,
) -> DataFrame:
    """Return the top ``k`` unreviewed products for each reviewer, or all of them if there are fewer.

    ALS runs for ``max_iter`` iterations. A score is the dot product of the factors plus a popularity
    term. ``shelf`` is the number of products scored per bucket and does not affect the result.
    """
    interactions = save(facts.select("reviewerid", "asin").distinct()).rows
    product_ranks = _rank_by_frequency(interactions, "asin")
    user_ranks = _rank_by_frequency(interactions, "reviewerid")
    users = user_ranks.rows.toDF("reviewerid", "activity", "person")
    indexed = lookup_join(
        lookup_join(interactions, product_ranks.rows, "asin"), users, "reviewerid"
    )
    history = save(indexed.select("person", "rank")).rows

    top_k = _top_k_per_user(facts.sparkSession.createDataFrame([], _SCORE_SCHEMA), k)
    if product_ranks.totals["size"]:
        user_factors, item_factors = _factors(history, num_factors, max_iter)
        popularity = _POPULARITY_WEIGHT * F.col("count") / user_ranks.totals["size"]
        products = item_factors.join(
            product_ranks.rows.select("rank", popularity.alias("popularity")), "rank"
        )
        top_k = _search_top_k(
            user_factors, _bucket_products(products, shelf), history, num_factors, k
        )
    return (
        lookup_join(top_k, product_ranks.rows, "rank")
        .join(users, "person")
        .select("reviewerid", "place", "asin", "score")
    )


def _rank_by_frequency(interactions: DataFrame, key: str) -> ScratchTable:
    """Return each key's interaction ``count`` and 1-based frequency ``rank``, which doubles as a compact id."""
    by_count = RangePartitionedWindow([], [F.desc("count"), key])
    ranked = by_count.total_before(
        by_count.split(interactions.groupBy(key).count()), F.lit(1), "ahead"
    )
    return save(ranked.selectExpr(key, "count", "ahead + 1 AS rank"), size=F.count("*"))


def _factors(
    history: DataFrame, num_factors: int, max_iter: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user factors ``(person, likes)`` and item factors ``(rank, offers)``."""
    num_blocks = history.sparkSession.sparkContext.defaultParallelism
    model = ALS(
        userCol="person",
        itemCol="rank",
        rank=num_factors,
        maxIter=max_iter,
        implicitPrefs=True,
        nonnegative=True,
        alpha=_CONFIDENCE,
        regParam=_PENALTY,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(history.withColumn("rating", F.lit(1.0)))
    return (
        save(model.userFactors.toDF("person", "likes")).rows,
        save(model.itemFactors.toDF("rank", "offers")).rows,
    )


def _length(vector_col: str) -> Column:
    return F.sqrt(dot(F.col(vector_col).cast("array<double>"), vector_col))


def _top_k_per_user(scored: DataFrame, k: int) -> DataFrame:
    return get_top_k_per_group(scored, ["person"], [F.desc("score"), "rank"], k)


def _bucket_products(products: DataFrame, size: int) -> ScratchTable:
    """Add each product's factor norm (``length``) and 0-based bucket id (``shelf``)."""
    window = RangePartitionedWindow(
        [], [(F.col("length") + F.col("popularity")).desc(), "rank"]
    )
    partitioned = window.split(products.withColumn("length", _length("offers")))
    ranked = window.total_before(partitioned, F.lit(1), "ahead")
    return save(
        ranked.selectExpr(*products.columns, "length", f"ahead div {size} AS shelf"),
        last=F.max("shelf"),
    )


def _search_top_k(
    users: DataFrame,
    buckets: ScratchTable,
    history: DataFrame,
    num_factors: int,
    k: int,
) -> DataFrame:
    """Find each user's top ``k`` unseen products. Each pass quadruples the total number of buckets scanned."""
    bucketed = lookup_join(
        history,
        buckets.rows.select("rank", "shelf").withColumn("rank", F.expr("bigint(rank)")),
        "rank",
    )
    seen = save(
        bucketed.groupBy("person", "shelf").agg(F.collect_list("rank").alias("seen"))
    ).rows
    active_users = save(users.withColumn("floor", F.lit(-math.inf)), size=F.count("*"))
    top_k = users.sparkSession.createDataFrame([], _SCORE_SCHEMA)
    bucket_ids = range(1)
    while active_users.totals["size"]:
        scored = _score_buckets(active_users, buckets.rows, seen, bucket_ids, k)
        top_k = save(_top_k_per_user(top_k.drop("place").unionByName(scored), k)).rows
        bucket_ids = range(
            bucket_ids.stop, min(4 * bucket_ids.stop, buckets.totals["last"] + 1)
        )
        if not bucket_ids:
            break
        kth_scores = top_k.filter(F.col("place") == k).select("person", "score")
        updated_users = active_users.rows.join(kth_scores, "person", "left").withColumn(
            "floor", F.greatest("floor", "score")
        )
        upper_bound = _score_upper_bound(
            buckets.rows.filter(F.col("shelf") >= bucket_ids.start), num_factors
        )
        active_users = save(
            updated_users.drop("score").filter(upper_bound >= F.col("floor")),
            size=F.count("*"),
        )
    return top_k


def _score_upper_bound(products: DataFrame, num_factors: int) -> Column:
    """Bound a user's score over ``products`` by the maximum norm or per-factor maxima, whichever is tighter."""
    max_exprs = (F.max(F.col("offers")[factor]) for factor in range(num_factors))
    max_norm, max_popularity, *max_factors = products.agg(
        F.max("length"), F.max("popularity"), *max_exprs
    ).first()
    return (
        F.least(_length("likes") * max_norm, dot("likes", F.lit(max_factors)))
        + max_popularity
    ) * _ROUNDING_MARGIN


def _score_buckets(
    users: ScratchTable, products: DataFrame, seen: DataFrame, bucket_ids: range, k: int
) -> DataFrame:
    """Return the top ``k`` unseen products per user and bucket that meet the user's score threshold (``floor``)."""

    def score_tile(tile_users: pa.Table, tile_products: pa.Table) -> pa.Table:
        tile_products = tile_products.sort_by("rank")
        ranks = tile_products["rank"].to_numpy()
        popularity = tile_products["popularity"].to_numpy()
        item_factors = (
            tile_products["offers"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile_products), -1)
            .astype(float)
        )
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in tile_users.to_batches(_USER_BATCH_SIZE):
            scores = (
                batch["likes"].flatten().to_numpy().reshape(-1, item_factors.shape[1])
                @ item_factors.T
            )
            scores += popularity
            rows = np.arange(len(batch)).repeat(
                batch["seen"].value_lengths().fill_null(0).to_numpy()
            )
            scores[rows, np.searchsorted(ranks, batch["seen"].flatten().to_numpy())] = (
                -np.inf
            )
            user_ids = batch["person"].to_numpy()
            thresholds = batch["floor"].to_numpy()
            rows = np.arange(len(batch))
            for _ in range(k):
                top_indices = scores.argmax(axis=1)
                top_scores = scores[rows, top_indices]
                if not (
                    is_candidate := (top_scores >= thresholds) & (top_scores > -np.inf)
                ).any():
                    break
                results.append(
                    (
                        user_ids[is_candidate],
                        ranks[top_indices[is_candidate]],
                        top_scores[is_candidate],
                    )
                )
                scores[rows, top_indices] = -np.inf
        return pa.table(
            [np.concatenate(parts) for parts in zip(*results)],
            ["person", "rank", "score"],
        )

    def explode_range(name: str, values: range) -> Column:
        return F.expr(f"explode(sequence({values[0]}L, {values[-1]}L))").alias(name)

    tile_ids = range(math.ceil(users.totals["size"] / _USERS_PER_TILE))
    keys = ["tile", "shelf"]
    user_tiles = users.rows.select(
        "*",
        F.expr(f"person % {len(tile_ids)}L AS tile"),
        explode_range("shelf", bucket_ids),
    )
    product_tiles = products.filter(
        F.col("shelf").between(bucket_ids[0], bucket_ids[-1])
    ).select("*", explode_range("tile", tile_ids))
    # Set the partition count explicitly because the input size understates the compute cost.
    num_partitions = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    user_tiles = (
        user_tiles.join(seen, ["person", "shelf"], "left")
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
    )
    return user_tiles.cogroup(
        product_tiles.repartition(num_partitions, *keys).groupBy(*keys)
    ).applyInArrow(score_tile, _SCORE_SCHEMA)
