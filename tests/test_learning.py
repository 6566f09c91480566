"""Tests for model accuracy on held-out sample rows and output validity on edge cases."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.functions.dates import OPEN_END, timestamp_literal
from reviewmart.learning import (
    ConvergenceError,
    bias,
    forecast,
    imputation,
    linear,
    recommend,
    segments,
    topics,
)
from reviewmart.plans.estimates import queries
from reviewmart.sources.inputs import read
from tests import brute_force
from tests.compare import assert_same_rows, expected, run_sql, collect_tuples
from tests.odd_tables import DELIVERIES

CUTOFF = queries.FIRST_HELD_OUT_DELIVERY


def rating_of(review: dict) -> float | None:
    return review["overall"] if 1 <= (review["overall"] or 0) <= 5 else None


def share_of(review: dict) -> float | None:
    votes = review["votes"] or []
    return (
        votes[0] / votes[1]
        if len(votes) == 2 and 0 <= votes[0] <= votes[1] != 0
        else None
    )


def category_of(record: dict) -> str | None:
    return (record["paths"] and record["paths"][0] and record["paths"][0][0]) or None


def price_of(record: dict) -> float | None:
    return record["price_value"] if (record["price_value"] or 0) > 0 else None


def evaluate(spark, data_dir, query, label_of):
    """Verify the train/test split and return training labels, held-out (actual, predicted) pairs and all predictions."""
    if label_of in (rating_of, share_of):
        rows = {
            row["row_index"]: row
            for row in expected(data_dir, "parsed_reviews").to_pylist()
        }
        eligible_keys = {
            key for key, row in rows.items() if row["delivered_at"] < CUTOFF
        }
    else:
        rows = {
            row["asin"]: row
            for row in expected(data_dir, "product_records").to_pylist()
        }
        eligible_keys = {
            key for key in rows if hashlib.md5(key.encode()).hexdigest()[0] not in "012"
        }
    labels = {
        key: label_of(row) for key, row in rows.items() if label_of(row) is not None
    }
    train_keys = eligible_keys & labels.keys()

    result = collect_tuples(query(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (key, key in labels) for key in rows.keys() - train_keys
    )
    held_out = [
        (labels[key], predicted)
        for key, is_held_out, predicted in result
        if is_held_out
    ]
    return [labels[key] for key in train_keys], held_out, [row[2] for row in result]


@pytest.mark.parametrize(
    ("query", "label_of", "is_sound"),
    [
        (queries.predict_rating_from_text, rating_of, lambda value, _: 1 <= value <= 5),
        (
            queries.predict_review_helpfulness,
            share_of,
            lambda value, _: 0 <= value <= 1,
        ),
        (
            queries.predict_missing_category,
            category_of,
            lambda value, train_labels: value in train_labels,
        ),
        (
            queries.predict_missing_price,
            price_of,
            lambda value, _: 0 < value < math.inf,
        ),
    ],
)
def test_predictions_are_valid_on_edge_cases(spark, odd_dir, query, label_of, is_sound):
    train_labels, _, predictions = evaluate(spark, odd_dir, query, label_of)
    assert predictions and all(is_sound(value, train_labels) for value in predictions)


@pytest.mark.parametrize(
    ("query", "label_of", "ratio"),
    [
        (queries.predict_rating_from_text, rating_of, 0.85),
        (queries.predict_review_helpfulness, share_of, 1),
    ],
)
def test_review_models_beat_mean_baseline(spark, samples, query, label_of, ratio):
    train_labels, held_out, _ = evaluate(spark, samples / "sf0.01", query, label_of)
    actual, predicted = np.array(held_out).T
    assert np.linalg.norm(actual - predicted) < ratio * np.linalg.norm(
        actual - np.mean(train_labels)
    )


@pytest.mark.parametrize(("size", "ratio"), [("sf0.01", 1), ("sf0.1", 0.7)])
def test_category_model_beats_majority_class_baseline(spark, samples, size, ratio):
    train_labels, held_out, _ = evaluate(
        spark, samples / size, queries.predict_missing_category, category_of
    )
    ((majority_class, _),) = Counter(train_labels).most_common(1)
    errors = sum(actual != predicted for actual, predicted in held_out)
    assert errors < ratio * sum(actual != majority_class for actual, _ in held_out)


@pytest.mark.parametrize(("size", "ratio"), [("sf0.01", 1), ("sf0.1", 0.8)])
def test_price_model_beats_median_baseline(spark, samples, size, ratio):
    train_labels, held_out, _ = evaluate(
        spark, samples / size, queries.predict_missing_price, price_of
    )
    actual, predicted = np.log(held_out).T
    assert (
        np.abs(actual - predicted).sum()
        < ratio * np.abs(actual - np.log(np.median(train_labels))).sum()
    )


def test_held_out_ratings_and_letter_case_do_not_affect_predictions(spark, samples):
    reviews_df = read(spark, samples / "sf0.001", model.RAW_REVIEWS)
    flipped_rating = F.when(
        F.col("delivered_at") >= CUTOFF, 6 - F.col("overall")
    ).otherwise(F.col("overall"))
    modified_df = reviews_df.withColumns(
        {"overall": flipped_rating, "summary": F.upper("summary")}
    )
    before, after = (
        dict(
            collect_tuples(
                imputation.predict_rating(df, timestamp_literal(CUTOFF)).drop(
                    "held_out"
                )
            )
        )
        for df in (reviews_df, modified_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize("labelled", [False, True])
def test_imputation_with_zero_or_one_training_example(frame, labelled):
    def make_product_row(key, asin, categories, price):
        return (
            key,
            "1",
            asin,
            None,
            None,
            categories,
            None,
            None,
            price,
            None,
            None,
            DELIVERIES[0],
        )

    train_rows = [make_product_row(1, "A", "[['Shoes']]", "8")] if labelled else []
    products_df = frame(
        model.RAW_PRODUCTS, [*train_rows, make_product_row(2, "B", None, None)]
    )
    assert collect_tuples(imputation.predict_category(products_df)) == [
        ("B", False, "Shoes" if labelled else None)
    ]
    assert collect_tuples(imputation.predict_price(products_df)) == [
        ("B", False, pytest.approx(8) if labelled else None)
    ]


def assert_matches_ridge_solution(facts_df) -> None:
    ratings = collect_tuples(facts_df.select("reviewerid", "asin", "average_rating"))
    result = {
        asin: metrics
        for asin, *metrics in collect_tuples(bias.adjusted_ratings(facts_df))
    }
    exact_solution = brute_force.compute_adjusted_ratings(ratings)
    assert result.keys() == exact_solution.keys()
    for asin, adjusted in exact_solution.items():
        product_ratings = [
            rating for _, rated_asin, rating in ratings if rated_asin == asin
        ]
        assert result[asin] == [
            len(product_ratings),
            pytest.approx(np.mean(product_ratings)),
            pytest.approx(adjusted, abs=1e-3),
        ]


def test_adjusted_ratings_match_ridge_solution(spark, data_dir):
    assert_matches_ridge_solution(read(spark, data_dir, model.STORED_FACTS))


def test_adjusted_ratings_match_ridge_solution_on_skewed_data(frame):
    randrange = random.Random(0).randrange
    rows = [
        (f"U{randrange(300)}", f"P{randrange(60)}", 1.0 + randrange(5))
        for _ in range(6000)
    ]
    schema = "reviewerid string, asin string, average_rating double"
    assert_matches_ridge_solution(frame(schema, rows + [("U0", "P0", 1.0)] * 3000))


def get_products_by_reviewer(data_dir, year_filter: str) -> dict[str, set[str]]:
    sql = f"SELECT reviewerid, list(asin) FROM stored_facts WHERE year(date_value) {year_filter} GROUP BY 1"
    return defaultdict(
        set,
        {
            reviewer: set(asins)
            for reviewer, asins in collect_tuples(run_sql(data_dir, sql))
        },
    )


def test_recommendations_are_complete_unseen_and_beat_popularity_baseline(
    spark, data_dir, odd_dir
):
    history = get_products_by_reviewer(data_dir, "< 2022")
    held_out = get_products_by_reviewer(data_dir, ">= 2022")
    popularity = Counter(asin for asins in history.values() for asin in asins)
    popularity_ranking = sorted(popularity, key=lambda asin: (-popularity[asin], asin))
    recommendations = defaultdict(list)
    for reviewer, *entry in sorted(
        collect_tuples(queries.recommend_products(spark, data_dir))
    ):
        recommendations[reviewer].append(entry)
    assert recommendations.keys() <= history.keys()

    hits = baseline_hits = 0
    for reviewer, seen in history.items():
        unseen = [asin for asin in popularity_ranking if asin not in seen]
        ranks, asins, scores = (
            [entry[n] for entry in recommendations[reviewer]] for n in range(3)
        )
        assert ranks == list(range(1, min(10, len(unseen)) + 1))
        assert len(set(asins) & set(unseen)) == len(ranks) and scores == sorted(
            scores, reverse=True
        )
        hits += len(held_out[reviewer] & set(asins))
        baseline_hits += len(held_out[reviewer] & set(unseen[:10]))
    assert data_dir == odd_dir or hits > baseline_hits


@pytest.mark.parametrize("shelf", [30, 1000])
def test_recommendations_match_brute_force_scoring(frame, monkeypatch, shelf):
    rng = random.Random(0)
    captured_factors = []
    original_fit = recommend._factors
    interactions = {
        (f"U{n}", f"P{int(300 * rng.random() ** 2)}")
        for n in range(150)
        for _ in range(1 + n % 25)
    }
    interactions |= {
        ("nearly all", asin) for asin in sorted({asin for _, asin in interactions})[4:]
    }

    def fit_and_capture(*args):
        captured_factors.extend(original_fit(*args))
        return captured_factors

    monkeypatch.setattr(recommend, "_factors", fit_and_capture)
    facts_df = frame("reviewerid string, asin string", sorted(interactions))
    recommendations = defaultdict(dict)
    for reviewer, _, asin, score in sorted(
        collect_tuples(recommend.recommend(facts_df, shelf=shelf))
    ):
        recommendations[reviewer][asin] = score

    activity, popularity = map(Counter, zip(*interactions))
    user_factors, item_factors = (
        dict(
            zip(
                sorted(counts, key=lambda key: (-counts[key], key)),
                (row[1] for row in sorted(factors_df.collect())),
            )
        )
        for counts, factors_df in zip((activity, popularity), captured_factors)
    )
    for reviewer in activity:
        unseen = (asin for asin in popularity if (reviewer, asin) not in interactions)
        scores = {
            asin: np.dot(user_factors[reviewer], item_factors[asin])
            + 3 * popularity[asin] / len(activity)
            for asin in unseen
        }
        assert list(recommendations[reviewer].values()) == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )
        assert recommendations[reviewer] == pytest.approx(
            {asin: scores[asin] for asin in recommendations[reviewer]}
        )


def test_forecast_reports_actuals_and_beats_seasonal_naive_baseline(
    spark, data_dir, odd_dir
):
    monthly_volume_sql = """SELECT category, strftime(date_value, '%Y-%m'), sum(review_count)::BIGINT
        FROM stored_facts JOIN stored_products USING (asin) WHERE is_current GROUP BY ALL"""
    volume = Counter(
        {
            row[:2]: row[2]
            for row in collect_tuples(run_sql(data_dir, monthly_volume_sql))
        }
    )
    result = collect_tuples(queries.forecast_review_volume(spark, data_dir))
    train_categories = {category for category, month in volume if month < "2022"}
    assert sorted(row[:2] for row in result) == [
        (category, f"2022-{month:02d}")
        for category in sorted(train_categories)
        for month in range(1, 13)
    ]
    error = baseline_error = 0
    for category, month, predicted, actual in result:
        assert actual == volume[category, month] and 0 <= predicted < math.inf
        error += abs(predicted - actual)
        baseline_error += abs(volume[category, month.replace("2022", "2021")] - actual)
    assert data_dir == odd_dir or error < baseline_error


@pytest.mark.parametrize(("flood", "tolerance"), [(0, 1e-6), (1_000_000, 0.15)])
def test_forecast_extrapolates_trend_and_seasonality_despite_outlier(
    frame, flood, tolerance
):
    rows = [
        (
            "P",
            date(2018 + year_offset, month, 1),
            3.0,
            round(8 * month * 1.5**year_offset),
        )
        for year_offset in range(4)
        for month in range(1, 13)
    ]
    rows.append(("P", date(2018, 12, 2), 3.0, flood))
    facts_df = frame(
        "asin string, date_value date, average_rating double, review_count bigint", rows
    )
    dimension_df = frame(
        "asin string, category string, is_current boolean", [("P", "Shoes", True)]
    )
    predicted = [
        row[2]
        for row in sorted(
            collect_tuples(forecast.forecast_volume(facts_df, dimension_df, 2022))
        )
    ]
    actual = np.array([8 * month * 1.5**4 for month in range(1, 13)])
    assert np.abs(predicted - actual).sum() <= tolerance * actual.sum()


def test_forecast_preserves_recurring_seasonal_spike(frame):
    def compute_volume(year, month):
        return round((2000 if month == 10 else 100) * 1.1 ** (year - 2018))

    rows = [
        ("P", date(*year_month, 1), 3.0, compute_volume(*year_month))
        for year_month in product(range(2018, 2022), range(1, 13))
    ]
    facts_df = frame(
        "asin string, date_value date, average_rating double, review_count bigint", rows
    )
    dimension_df = frame(
        "asin string, category string, is_current boolean", [("P", "Shoes", True)]
    )
    predicted = [
        row[2]
        for row in sorted(
            collect_tuples(forecast.forecast_volume(facts_df, dimension_df, 2022))
        )
    ]
    assert predicted == pytest.approx(
        [compute_volume(2022, month) for month in range(1, 13)], rel=0.01
    )


def test_fit_raises_convergence_error_at_max_steps(spark, samples):
    facts_df = read(spark, samples / "sf0.01", model.STORED_FACTS)
    train_df = facts_df.selectExpr(
        "array(asin, reviewerid) AS terms",
        "average_rating AS label",
        "true AS training",
    )
    with pytest.raises(ConvergenceError):
        linear.regress(train_df, width=2**10, penalty=1.0, max_steps=2)
    with pytest.raises(ConvergenceError):
        segments.segment_reviewers(facts_df, max_steps=2)


def test_summary_only_term_affects_predicted_helpfulness(frame):
    rows = [
        (
            index,
            "U",
            "P",
            None,
            votes,
            "same text",
            4.0,
            summary,
            None,
            None,
            DELIVERIES[0],
        )
        for index, (summary, votes) in enumerate(
            [("thorough", None), ("careless", None)]
            + [("thorough", "[9, 10]"), ("careless", "[1, 10]")] * 1000
        )
    ]
    predictions_df = imputation.predict_helpfulness(
        frame(model.RAW_REVIEWS, rows), timestamp_literal(CUTOFF)
    )
    (_, _, thorough_score), (_, _, careless_score) = sorted(
        collect_tuples(predictions_df)
    )
    assert thorough_score > 0.8 and careless_score < 0.2


def test_segments_form_five_compact_converged_clusters(spark, samples):
    result = collect_tuples(queries.reviewer_segments(spark, samples / "sf0.01"))
    features = np.array(
        [
            (math.log(row_count), rating, recency_days)
            for _, row_count, rating, recency_days, _ in result
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = np.array([row[4] for row in result]) - 1
    assert set(assignments) == set(range(5))
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == assignments).mean() >= 0.95
    assert (
        np.square(features - centroids[assignments]).sum()
        <= 0.45 * np.square(features).sum()
    )


def test_segments_report_per_reviewer_metrics(spark, data_dir):
    metrics_sql = """SELECT reviewerid, count(*), avg(average_rating),
        (SELECT max(date_value) FROM stored_facts) - max(date_value) FROM stored_facts GROUP BY 1"""
    result = collect_tuples(queries.reviewer_segments(spark, data_dir).drop("segment"))
    assert_same_rows(result, collect_tuples(run_sql(data_dir, metrics_sql)))


@pytest.mark.parametrize(
    "ratings", [[4.0], [4.0, 2.0], [4.33] * 7, [1.0, 5.0, 1.0, 5.0]]
)
def test_one_segment_per_distinct_point_when_fewer_points_than_clusters(frame, ratings):
    rows = [(f"U{n}", rating, date(2022, 1, 1)) for n, rating in enumerate(ratings)]
    facts_df = frame("reviewerid string, average_rating double, date_value date", rows)
    segment_ratings = set(
        collect_tuples(
            segments.segment_reviewers(facts_df).select("segment", "avg_rating")
        )
    )
    assert sorted(segment for segment, _ in segment_ratings) == list(
        range(1, len(set(ratings)) + 1)
    )


def test_recovers_synthetic_complaint_topics_per_brand(frame):
    # Synthetic reviews: each brand's complaints are sampled from a single topic's terms.
    terms_by_brand = {
        "Slow": ["late", "lost", "delayed"],
        "Frail": ["torn", "cracked", "bent"],
    }
    rng, reviews = random.Random(0), []
    for index in range(900):
        brand, is_complaint = rng.choice(list(terms_by_brand)), index % 3 == 0
        words = rng.sample(
            terms_by_brand[brand] if is_complaint else ["great", "comfy", "nice"], 2
        )
        text = f"It was {words[0]} and {words[1]}."
        stars = 1.0 if is_complaint else 5.0
        reviews.append(
            (
                index,
                "U",
                brand,
                None,
                None,
                text,
                stars,
                None,
                None,
                "1 2, 2022",
                CUTOFF,
            )
        )
    product_versions = [
        (brand, None, None, None, brand, "Shoes", CUTOFF, OPEN_END, True)
        for brand in terms_by_brand
    ]

    reviews_df = frame(model.RAW_REVIEWS, reviews)
    dimension_df = frame(model.PRODUCTS, product_versions)
    result = topics.complaint_topics(
        reviews_df, dimension_df, themes=2, shown_terms=3
    ).collect()
    assert {row.brand: set(row.topic_terms.split(", ")) for row in result} == {
        brand: set(terms) for brand, terms in terms_by_brand.items()
    }
    assert [row.complaint_share for row in result] == [1.0, 1.0]
    assert sum(row.complaints for row in result) == 300


def test_recovers_rare_summary_topic_among_many_frequent_terms(frame):
    # Synthetic reviews: long complaints from a large vocabulary, plus a few from a disjoint one.
    rng = random.Random(0)
    rare_terms = ["rusty", "leaky", "wobbly"]
    common_terms = ["".join(letters) for letters in product("abcdefghijk", repeat=3)][
        :1200
    ]
    reviews = [(1.0, " ".join(rng.sample(common_terms, 150)), None) for _ in range(400)]
    reviews += [(1.0, None, " ".join(rng.sample(rare_terms, 2))) for _ in range(24)] + [
        (5.0, "fine", None)
    ] * 1000
    rows = [
        (index, "U", "P", None, None, text, stars, summary, None, None, CUTOFF)
        for index, (stars, text, summary) in enumerate(reviews)
    ]
    topics_df = topics.complaint_topics(
        frame(model.RAW_REVIEWS, rows), frame(model.PRODUCTS, []), themes=2
    )
    assert {
        row.complaints: set(row.topic_terms.split(", ")) for row in topics_df.collect()
    }[24] == set(rare_terms)


def test_finds_topics_in_smallest_sample(spark, samples):
    rows = queries.complaint_topics(spark, samples / "sf0.001").collect()
    assert len({row.topic for row in rows} - {0}) > 2
    assert sum(row.complaints for row in rows if row.topic) > 0.8 * sum(
        row.complaints for row in rows
    )


def test_complaint_shares_sum_to_one_per_brand_and_month(spark, data_dir):
    shares = Counter()
    for row in queries.complaint_topics(spark, data_dir).collect():
        shares[row.brand, row.year_month] += row.complaint_share
    assert shares and list(shares.values()) == pytest.approx([1] * len(shares))
