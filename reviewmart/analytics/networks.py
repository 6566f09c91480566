"""Graph analytics on product-to-product and reviewer-to-product links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.analytics.catalogue import (
    primary_category,
    product_links,
    listed_products,
    product_records,
)
from reviewmart.operators import graphs
from reviewmart.operators.skew import lookup_join
from reviewmart.sources.scratch import save


def _edges(feed: DataFrame, relation: str | None = None) -> DataFrame:
    """Return edges whose target is in the catalogue, optionally filtered by ``relation``."""
    links = (
        product_links(feed)
        if relation is None
        else product_links(feed).filter(F.col("relation") == relation)
    )
    edges = links.selectExpr("asin AS src", "related_asin AS dst")
    return lookup_join(edges, listed_products(feed).toDF("dst"), "dst", "left_semi")


def review_k_core(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the k-core of the reviewer-product graph, where every node has at least ``k`` neighbours."""
    pairs = facts.groupBy("reviewerid", "asin").agg(
        F.sum("review_count").alias("total_reviews")
    )
    return graphs.find_k_core(pairs, "reviewerid", "asin", k)


def product_families(feed: DataFrame) -> DataFrame:
    """Group products into bought-together connected components, identified by their lowest ``asin``."""
    components = graphs.connected_components(save(_edges(feed, "bought_together")).rows)
    members = save(components.withColumnRenamed("node", "asin")).rows
    families = members.groupBy("component").agg(
        F.min("asin").alias("least"), F.count("*").alias("size")
    )
    return (
        listed_products(feed)
        .join(lookup_join(members, families, "component"), "asin", "left")
        .selectExpr(
            "asin", "ifnull(least, asin) AS family_id", "ifnull(size, 1) AS family_size"
        )
    )


def product_centrality(feed: DataFrame) -> DataFrame:
    """Compute each product's in-degree and PageRank in the also-bought graph."""
    edges = save(_edges(feed, "also_bought")).rows
    scores = graphs.page_rank(listed_products(feed).toDF("node"), edges)
    in_degrees = edges.groupBy(F.col("dst").alias("node")).count()
    return scores.join(in_degrees, "node", "left").selectExpr(
        "node AS asin", "coalesce(count, 0) AS in_links", "score"
    )


def propose_categories(feed: DataFrame) -> DataFrame:
    """Infer missing categories by label propagation from the nearest related products that have one."""
    records = product_records(feed, "categories")
    labels = save(
        records.select(F.col("asin").alias("node"), primary_category().alias("label"))
    ).rows
    propagated_labels = graphs.propagate_labels(
        labels.filter("label IS NOT NULL"), _edges(feed)
    )
    unmapped = labels.filter("label IS NULL").select("node")
    return unmapped.join(propagated_labels, "node", "left").toDF(
        "asin", "category", "round_no"
    )
