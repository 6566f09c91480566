"""Topic modelling of complaints (low-rated reviews), aggregated by brand and month.

A topic is a cluster of complaint terms that tend to co-occur in reviews. Terms are embedded using
the leading eigenvectors of the bipartite term-complaint graph (Dhillon, 2001), then clustered
around the most nearly orthogonal anchor terms (Damle et al., 2019). The vocabulary stays in
DataFrames throughout, regardless of its size, and the topics are deterministic for a given input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.analytics.reviews import deduplicate_by_row_index
from reviewmart.functions.dates import year_month
from reviewmart.functions.numbers import LOW_RATING_THRESHOLD, in_rating_range
from reviewmart.functions.parsing import parse_review_date
from reviewmart.functions.text import words_with_negation
from reviewmart.learning.vectors import dot, vector_matrix_product, vector_sum
from reviewmart.operators.products import get_current_labels
from reviewmart.operators.skew import lookup_join, plurality_vote, get_top_k_per_group
from reviewmart.sources.scratch import ScratchTable, save

# A term gets weight 0.5 when its complaint count is this many standard deviations above the expected count.
_HALF_WEIGHT_SCORE = 4.0
# Pseudocount added to each term's complaint count, so that a few rare terms cannot form a topic.
_PRIOR_USES = 5.0
_EPSILON = 1e-9


def complaint_topics(
    feed: DataFrame, product_dim: DataFrame, themes: int = 6, shown_terms: int = 6
) -> DataFrame:
    """Return the count and share of complaints for each topic, by brand and month.

    Each complaint is assigned the highest-scoring topic for its summary and text, or ``topic`` 0 if
    they contain no topic terms. Unknown products have a null brand, and undated reviews a null month.
    """
    is_low_rated = (F.col("overall") < LOW_RATING_THRESHOLD).alias("low")
    rated = feed.filter(in_rating_range(F.col("overall")))
    reviews = deduplicate_by_row_index(
        rated, "asin", "reviewtime", "summary", "reviewtext", is_low_rated
    ).select(
        "row_index",
        "asin",
        "low",
        year_month(parse_review_date(F.col("reviewtime"))).alias("year_month"),
        *(
            F.array_distinct(words_with_negation(F.col(name))).alias(name)
            for name in ("summary", "reviewtext")
        ),
    )
    complaints = save(reviews.filter("low")).rows
    term_weights = complaint_terms(
        reviews.select("low", F.array_union("summary", "reviewtext").alias("terms"))
    )
    occurrences = save(
        lookup_join(
            _weighted_term_occurrences(complaints), term_weights, "term", "inner"
        )
    ).rows
    term_topics = _cluster_terms(_embed_terms(occurrences, themes), themes)

    score = F.sum(F.col("share") * F.col("lean")).alias("lean")
    topic_scores = (
        lookup_join(occurrences, term_topics, "term", "inner")
        .groupBy("row_index", "topic")
        .agg(score)
    )
    main_topics = topic_scores.groupBy("row_index").agg(
        plurality_vote("topic", "lean").alias("topic")
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "term")))["term"], ", "
    )
    top_terms = get_top_k_per_group(
        term_topics, ["topic"], [F.desc("lean"), "term"], shown_terms
    )
    topic_labels = top_terms.groupBy("topic").agg(label.alias("topic_terms"))
    return (
        complaints.join(main_topics, "row_index", "left")
        .groupBy("asin", "year_month", F.zeroifnull("topic").alias("topic"))
        .count()
        .join(get_current_labels(product_dim, "brand"), "asin", "left")
        .join(F.broadcast(topic_labels), "topic", "left")
        .groupBy(
            "brand",
            "year_month",
            "topic",
            F.ifnull("topic_terms", F.lit("")).alias("topic_terms"),
        )
        .agg(F.sum("count").alias("complaints"))
        .withColumn(
            "complaint_share",
            F.col("complaints")
            / F.sum("complaints").over(Window.partitionBy("brand", "year_month")),
        )
    )


def complaint_terms(reviews: DataFrame, min_lift: float = 1.5) -> DataFrame:
    """Return the terms at least ``min_lift`` times as frequent in complaints as overall, each with a ``weight``.

    The weight grows from 0 to 1 with statistical significance, so filler words and rare names need no stop list.
    """
    # Append an empty sentinel term to every review; its counts give the overall complaint rate.
    counts = save(
        reviews.select("low", F.explode(F.array_append("terms", "")).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("uses"), F.count_if("low").alias("complaints")),
        share=F.expr("max(if(term = '', complaints / uses, 0))"),
    )
    expected = F.col("uses") * F.lit(counts.totals["share"])
    z_squared = F.try_divide((F.col("complaints") - expected) ** 2, F.col("complaints"))
    high_lift_terms = counts.rows.filter(
        (F.col("complaints") >= expected * min_lift) & (z_squared > 0)
    )
    return high_lift_terms.select(
        "term", (z_squared / (z_squared + _HALF_WEIGHT_SCORE**2)).alias("weight")
    )


def _weighted_term_occurrences(complaints: DataFrame) -> DataFrame:
    """Return one row per complaint and term, with its occurrence weight in ``share``.

    Summaries are mostly stock phrases, so their words split a weight of 1 to keep each phrase from becoming a topic.
    """

    def with_share(terms: Column, share: Column) -> Column:
        return F.transform(
            terms, lambda term: F.struct(term.alias("term"), share.alias("share"))
        )

    text_terms = with_share(F.col("reviewtext"), F.lit(1.0))
    summary_terms = with_share(
        F.array_except("summary", "reviewtext"),
        F.try_divide(F.lit(1.0), F.size("summary")),
    )
    return complaints.select("row_index", F.inline(F.concat(text_terms, summary_terms)))


def _embed_terms(
    occurrences: DataFrame, themes: int, tolerance: float = 0.02
) -> DataFrame:
    """Compute each term's spectral embedding (``point``) by subspace iteration.

    Each iteration averages term embeddings per complaint, then complaint embeddings per term. The
    eigenvalue estimates never decrease, and iteration stops once the relative gain is within ``tolerance``.
    """
    num_dims = 2 * themes
    initial_embedding = F.array(
        *(F.xxhash64("term", F.lit(dim)) / 2.0**63 for dim in range(num_dims))
    )
    embedded = occurrences.withColumn("point", initial_embedding)
    previous = None
    eigenvalue_sums = [0.0]
    while True:
        updated = _update_term_embeddings(embedded, num_dims)
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.array(updated.totals["products"], float).reshape(num_dims, num_dims)
        )
        retained_dims = np.flatnonzero(eigenvalues > _EPSILON * eigenvalues.max())[::-1]
        eigenvalues, eigenvectors, num_dims = (
            eigenvalues[retained_dims],
            eigenvectors[:, retained_dims],
            len(retained_dims),
        )
        if previous:
            previous.discard()
            eigenvalue_sums.append(eigenvalues[:themes].sum())
        if not num_dims or (
            previous and eigenvalue_sums[-1] <= eigenvalue_sums[-2] * (1 + tolerance)
        ):
            embedding = vector_matrix_product(F.col("point"), eigenvectors[:, :themes])
            return updated.rows.select(
                "term",
                F.transform(embedding, lambda x: x * F.sqrt("mass")).alias("point"),
            )
        normalized = updated.rows.select(
            "term",
            vector_matrix_product(
                F.col("point"), eigenvectors / np.sqrt(eigenvalues)
            ).alias("point"),
        )
        embedded = lookup_join(occurrences, normalized, "term")
        previous = updated


def _update_term_embeddings(occurrences: DataFrame, num_dims: int) -> ScratchTable:
    occurrence_weight = F.col("weight") * F.col("share")
    smoothed_count = F.sum("share") + _PRIOR_USES
    complaints = occurrences.groupBy("row_index").agg(
        vector_sum(
            "point", num_dims, occurrence_weight, F.sum(occurrence_weight)
        ).alias("point"),
        F.collect_list(F.struct("term", "weight", "share")).alias("terms"),
    )
    updated = (
        complaints.select("point", F.inline("terms"))
        .groupBy("term", "weight")
        .agg(
            vector_sum("point", num_dims, F.col("share"), smoothed_count).alias(
                "point"
            ),
            (F.col("weight") * smoothed_count).alias("mass"),
        )
    )
    gram_exprs = (
        f"nvl(sum(mass * point[{i}] * point[{j}]), 0)"
        for i in range(num_dims)
        for j in range(num_dims)
    )
    return save(updated, products=F.expr(f"array({', '.join(gram_exprs)})"))


def _cluster_terms(terms: DataFrame, themes: int) -> DataFrame:
    """Return each term's 1-based ``topic`` and its projection onto that topic's anchor term (``lean``)."""
    anchors: list[np.ndarray] = []
    embedding = F.col("point")
    residual = F.col("point")
    while len(anchors) < themes:
        squared_norm = dot(residual, residual)
        anchor = (
            terms.filter(squared_norm > _EPSILON * dot(embedding, embedding))
            .orderBy(squared_norm.desc(), "term")
            .first()
        )
        if anchor is None:
            break
        anchors.append(anchor.point / np.linalg.norm(anchor.point))
        residual = vector_matrix_product(
            embedding, np.eye(len(anchor.point)) - np.linalg.pinv(anchors) @ anchors
        )
    projections = terms.withColumn(
        "leans", vector_matrix_product(embedding, np.transpose(anchors))
    )
    return projections.selectExpr(
        "term",
        "int(array_position(leans, array_max(leans))) AS topic",
        "array_max(leans) AS lean",
    ).filter("lean > 0")
