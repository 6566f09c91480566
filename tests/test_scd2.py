"""Tests for SCD Type 2 rules and the equivalence of optimized and step-by-step refreshes."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from reviewmart import model
from reviewmart.functions.dates import OPEN_END, timestamp_literal
from reviewmart.operators import products, staging
from reviewmart.operators.scd2 import SCD2Dimension
from reviewmart.sources.inputs import read
from reviewmart.sources.scratch import checkpoint
from tests.brute_force import apply_scd2_refresh
from tests.compare import assert_same_rows, collect_tuples

SCD2_CONFIG = SCD2Dimension("sku", ("price", "image"), sparse="image")
SOURCE_SCHEMA = "sku string, price double, image string"
DIMENSION_SCHEMA = (
    f"{SOURCE_SCHEMA}, start_date timestamp, end_date timestamp, is_current boolean"
)
OLD, RECENT, NOW = (datetime(year, 1, 1, tzinfo=UTC) for year in (2020, 2021, 2024))

# Each case describes one product: (existing versions, source row, expected versions).
CURRENT = (10.0, "a", OLD, OPEN_END, True)
CLOSED = (10.0, "a", OLD, RECENT, False)
NO_IMAGE = (10.0, None, OLD, OPEN_END, True)
EXPIRED = (10.0, "a", OLD, NOW, False)
OPENED = (12.0, "a", NOW, OPEN_END, True)
CASES = {
    "unchanged": ([CURRENT], (10.0, "a"), [CURRENT]),
    "changed": ([CURRENT], (12.0, "a"), [EXPIRED, OPENED]),
    "new": ([], (12.0, "a"), [OPENED]),
    "no longer listed": ([CURRENT], None, [CURRENT]),
    "gains a value": ([NO_IMAGE], (10.0, "a"), [NO_IMAGE]),
    "loses a value": ([CURRENT], (10.0, None), [CURRENT]),
    "closed, returns unchanged": ([CLOSED], (10.0, "a"), [CLOSED]),
    "closed, returns changed": ([CLOSED], (12.0, "a"), [CLOSED, OPENED]),
    "stored twice": ([CURRENT] * 2, (12.0, "a"), [EXPIRED, OPENED] * 2),
    "changes back": (
        [CLOSED, (12.0, "a", RECENT, OPEN_END, True)],
        (10.0, "a"),
        [CLOSED, (12.0, "a", RECENT, NOW, False), (10.0, "a", NOW, OPEN_END, True)],
    ),
}


def test_refresh_produces_expected_versions(frame):
    stored_rows = [(sku, *row) for sku, (rows, _, _) in CASES.items() for row in rows]
    source_rows = [(sku, *row) for sku, (_, row, _) in CASES.items() if row]
    expected_rows = [(sku, *row) for sku, (_, _, rows) in CASES.items() for row in rows]
    refreshed_df = SCD2_CONFIG.refresh(
        frame(DIMENSION_SCHEMA, stored_rows),
        frame(SOURCE_SCHEMA, source_rows),
        timestamp_literal(NOW),
    )
    assert_same_rows(collect_tuples(refreshed_df), expected_rows)


def test_null_safe_refresh_detects_change_from_null_and_ignores_missing_source_key(
    frame,
):
    dimension_df = frame(
        DIMENSION_SCHEMA, [("gains", *NO_IMAGE), ("unlisted", *CURRENT)]
    )
    source_df = frame(SOURCE_SCHEMA, [("gains", 10.0, "a")])
    refreshed_df = replace(SCD2_CONFIG, null_safe=True).refresh(
        dimension_df, source_df, timestamp_literal(NOW)
    )
    changed_versions = [
        ("gains", 10.0, None, OLD, NOW, False),
        ("gains", 10.0, "a", NOW, OPEN_END, True),
    ]
    assert_same_rows(
        collect_tuples(refreshed_df), [*changed_versions, ("unlisted", *CURRENT)]
    )


def test_refresh_matches_stepwise_result_and_is_idempotent(spark, odd_dir):
    scd2 = products.PRODUCT_SCD2
    as_of = timestamp_literal(NOW)
    stored_df = read(spark, odd_dir, model.STORED_PRODUCTS)
    staged_df = staging.staged_products(read(spark, odd_dir, model.RAW_PRODUCTS))
    source_df = checkpoint(products.get_latest_source(staged_df))

    with_new_keys_df = stored_df.unionByName(
        scd2.first_versions(stored_df, source_df, as_of)
    )
    expired_df = checkpoint(scd2.expire_changed(with_new_keys_df, source_df, as_of))
    expected_rows = collect_tuples(
        expired_df.unionByName(scd2.successors(expired_df, source_df, as_of))
    )

    refreshed_df = checkpoint(scd2.refresh(stored_df, source_df, as_of))
    assert_same_rows(collect_tuples(refreshed_df), expected_rows)
    assert_same_rows(
        collect_tuples(scd2.refresh(refreshed_df, source_df, as_of)), expected_rows
    )


@pytest.mark.parametrize("stored_versions", [0, 900])
def test_catch_up_matches_sequential_refreshes(frame, stored_versions):
    choice = random.Random(stored_versions).choice

    def sample_attributes():
        return choice([1.0, 1.0, 2.0]), choice(["a", "b", None])

    skus = [f"S{n}" for n in range(400)]
    stored_rows = [
        (
            choice(skus),
            *sample_attributes(),
            choice([OLD, RECENT]),
            OPEN_END,
            choice([True, False]),
        )
        for _ in range(stored_versions)
    ]
    expected_rows, source_rows = stored_rows, []
    for month in range(1, 7):
        as_of, batch = NOW.replace(month=month), {
            sku: sample_attributes() for sku in skus if choice([0, 1, 1])
        }
        source_rows += [(sku, *row, as_of) for sku, row in batch.items()]
        expected_rows = apply_scd2_refresh(expected_rows, batch, as_of)

    loads_df = frame(f"{SOURCE_SCHEMA}, delivered_at timestamp", source_rows)
    result_df = SCD2_CONFIG.catch_up(
        SCD2_CONFIG.first_changes(frame(DIMENSION_SCHEMA, stored_rows), loads_df),
        loads_df,
    )
    assert_same_rows(collect_tuples(result_df.drop("opened", "closed")), expected_rows)
