"""Tests for fact merges, monthly metrics, data quality checks and report ordering."""

from __future__ import annotations

import csv
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from reviewmart import model
from reviewmart.functions.dates import OPEN_END, timestamp_literal
from reviewmart.jobs.curate import adopt_existing_tables
from reviewmart.operators import facts, metrics, quality
from reviewmart.plans.reports import queries
from reviewmart.sources.scratch import checkpoint
from tests.compare import assert_same_rows, collect_tuples
from tests.conftest import build_stress_session

FIRST_LOAD = datetime(2024, 1, 1, tzinfo=UTC)
SECOND_LOAD = datetime(2024, 2, 1, tzinfo=UTC)
STAGED_SCHEMA = "reviewerid string, asin string, reviewdate date, unixreviewtime bigint, overall bigint"
FIRST_KEY = ("U1", "P1", date(2014, 2, 3), 1391385600)


@pytest.fixture
def dimension(frame):
    version = ("P1", "Boot", 5.0, None, "Acme", "Shoes", FIRST_LOAD, OPEN_END, True)
    return frame(model.PRODUCTS, [version])


@pytest.fixture
def staged(frame):
    ratings_by_key = {
        FIRST_KEY: [5, 4, 4],
        ("U2", "P1", date(2014, 2, 4), 1391472000): [1, None],
        ("U3", "P9", date(2014, 3, 15), 1394841600): [3],
    }
    return frame(
        STAGED_SCHEMA,
        [
            (*key, rating)
            for key, ratings in ratings_by_key.items()
            for rating in ratings
        ],
    )


def merged(stored_df, staged_df, dimension_df, load_time):
    incoming_df = facts.build_facts(
        facts.aggregate_reviews(staged_df), dimension_df, timestamp_literal(load_time)
    )
    return checkpoint(
        facts.merge_facts(stored_df, incoming_df, timestamp_literal(load_time))
    )


@pytest.fixture
def stored(frame, staged, dimension):
    return merged(frame(model.FACTS, []), staged, dimension, FIRST_LOAD)


def test_monthly_rating_is_unweighted_mean_of_rounded_means_and_rounds_half_up(
    stored, dimension
):
    result_df = metrics.compute_monthly_metrics(
        stored, dimension, facts.date_dimension(stored), "category"
    )
    assert collect_tuples(metrics.sort_metrics(result_df, "category")) == [
        ("2014-03", None, 3.0, 1),
        ("2014-02", "Shoes", 2.67, 4),
    ]


def test_merge_updates_measures_preserves_load_timestamp_and_is_idempotent(
    frame, stored, dimension
):
    correction_df = frame(STAGED_SCHEMA, [(*FIRST_KEY, 2)])
    merged_df = merged(stored, correction_df, dimension, SECOND_LOAD)
    assert_same_rows(
        collect_tuples(
            merged_df.select(
                "reviewerid", *facts.MERGE_UPDATE_COLUMNS, "load_timestamp"
            )
        ),
        [
            ("U1", 2.0, 1, SECOND_LOAD.date(), FIRST_LOAD),
            ("U2", 1.0, 1, FIRST_LOAD.date(), FIRST_LOAD),
            ("U3", 3.0, 1, FIRST_LOAD.date(), FIRST_LOAD),
        ],
    )
    assert_same_rows(
        collect_tuples(merged(merged_df, correction_df, dimension, SECOND_LOAD)),
        collect_tuples(merged_df),
    )


def test_quality_checks_pass_on_valid_load_and_fail_on_invalid_load(
    frame, staged, stored, dimension
):
    products_df = frame("metadataid string", [("1",), ("2",)])

    def get_failed_checks(raw_reviews, staged_reviews, staged_products, facts):
        feeds = quality.union_layers(raw_reviews, staged_reviews), quality.union_layers(
            products_df, staged_products
        )
        report = collect_tuples(quality.build_load_report(*feeds, facts, dimension))
        assert len(report) == 8
        return {name: value for name, value, passed in report if not passed}

    matched_df = stored.filter("asin = 'P1'")
    assert not get_failed_checks(
        raw_reviews=staged,
        staged_reviews=staged,
        staged_products=products_df,
        facts=matched_df,
    )

    invalid_df = staged.union(frame(STAGED_SCHEMA, [(None, "P1", None, None, 6)]))
    assert get_failed_checks(
        raw_reviews=invalid_df.union(
            frame(STAGED_SCHEMA, [("lost", None, None, None, 3)] * 2)
        ),
        staged_reviews=invalid_df,
        staged_products=products_df.limit(1),
        facts=stored,
    ) == {
        "reviewer_parity": 1,
        "review_row_count": 2,
        "null_keys_external": 3,
        "null_keys_staged": 1,
        "rating_range": 1,
        "metadataid_parity": 1,
        "metadata_row_count": 1,
        "referential_integrity": 1,
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.metrics_by_category,
        queries.metrics_by_brand,
        queries.metrics_by_category_key,
    ],
)
def test_reports_sort_by_month_then_rating_descending(spark, odd_dir, query):
    sort_keys = [
        (month or "", rating)
        for month, _, rating, _ in collect_tuples(
            query(build_stress_session(spark), odd_dir)
        )
    ]
    assert sort_keys == sorted(sort_keys, reverse=True) and sort_keys[-1][0] == ""
