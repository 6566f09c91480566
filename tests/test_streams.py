"""Check that streaming jobs match batch results regardless of input order, batching and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from reviewmart import model
from reviewmart.operators.products import with_string_timestamps
from reviewmart.sources.inputs import read, read_stream
from reviewmart.streaming import monitors, star
from tests.compare import assert_same_table, expected, collect_tuples
from tests.odd_tables import DELIVERIES, EdgeCaseRowGenerator, write_table

REVIEWS = model.RAW_REVIEWS
PRODUCTS = model.RAW_PRODUCTS
DIMENSION = model.STORED_PRODUCTS
JOBS = {
    "stream_stage_reviews": (star.stage_reviews, REVIEWS),
    "stream_distinct_reviews": (star.distinct_reviews, REVIEWS),
    "stream_fact_upsert": (star.upsert_facts, REVIEWS),
    "stream_product_versions": (star.product_versions, PRODUCTS),
    "stream_category_metrics": (monitors.category_metrics, REVIEWS, DIMENSION),
    "stream_low_rating_alerts": (monitors.low_rating_alerts, REVIEWS),
    "stream_reviewer_sessions": (monitors.reviewer_sessions, REVIEWS),
    "stream_reviews_awaiting_product": (
        monitors.reviews_awaiting_product,
        REVIEWS,
        PRODUCTS,
        DIMENSION,
    ),
}


def remove_last_checkpoint_commit(warehouse, job) -> None:
    """Simulate a crash after a batch is published but before it is committed to the checkpoint."""
    commits_dir = Path(
        warehouse.root.uri.removeprefix("file:"), "_streams", job.table.name, "commits"
    )
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_with_out_of_order_input_restart_and_replay(
    spark, warehouse, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("reviewmart.sources.warehouse.MAX_WRITES", 1)
    build_job, *inputs = JOBS[name]
    tables = EdgeCaseRowGenerator(seed=1).tables()
    for feed in (REVIEWS, PRODUCTS):
        random.Random(name).shuffle(tables[feed])

    def write_parts_and_build_job(*parts: int):
        for feed in (REVIEWS, PRODUCTS):
            for part in parts:
                write_table(tmp_path, feed, tables[feed][part::3], part=f"part{part}")
        return build_job(
            *(
                (
                    read(spark, odd_dir, table)
                    if table is DIMENSION
                    else read_stream(spark, tmp_path, table, files_per_batch=1)
                )
                for table in inputs
            )
        )

    job = write_parts_and_build_job(0)
    job.catch_up(warehouse)
    remove_last_checkpoint_commit(warehouse, job)
    result_df = write_parts_and_build_job(1, 2).catch_up(warehouse)
    assert warehouse.snapshot().version == 3

    if build_job is star.stage_reviews:
        result_df = star.count_staging_outcomes(warehouse.snapshot())
    elif build_job is star.product_versions:
        result_df = with_string_timestamps(result_df)
    expected_table = expected(odd_dir, name)
    assert_same_table(
        result_df.select(*expected_table.column_names).toArrow(), expected_table
    )


@pytest.fixture
def after(spark, warehouse, tmp_path):
    """Return a helper that writes ``(day of January 2022, rating)`` reviews of one product and runs a job."""
    deliveries = iter(DELIVERIES)

    def process_delivery(build_job, reviews):
        delivered_at = next(deliveries)
        rows = [
            (
                0,
                "U",
                "P",
                *[None] * 3,
                rating,
                None,
                "0",
                f"1 {day}, 2022",
                delivered_at,
            )
            for day, rating in reviews
        ]
        write_table(tmp_path, REVIEWS, rows, part=f"{delivered_at:%m}")
        return sorted(
            collect_tuples(
                build_job(read_stream(spark, tmp_path, REVIEWS)).catch_up(warehouse)
            )
        )

    return process_delivery


def test_later_high_ratings_retract_alerts(after):
    assert len(after(monitors.low_rating_alerts, [(10, 1.0)] * 5)) == 7
    remaining_alerts = after(monitors.low_rating_alerts, [(12, 5.0)] * 6)
    assert [window_start.day for _, window_start, _, _ in remaining_alerts] == [4, 5]


def test_category_metrics_keep_pinned_categories_after_restart_with_newer_dimension(
    after, frame
):
    def make_job_builder(category):
        dimension_df = frame(monitors.PINNED_CATEGORIES, [("P", category, True)])
        return lambda feed: monitors.category_metrics(feed, dimension_df)

    after(make_job_builder("Shoes"), [(1, 5.0)])
    assert [row[:4] for row in after(make_job_builder("Bags"), [(1, 2.0)])] == [
        ("2022-01", "Shoes", 3.5, 2)
    ]


def test_late_review_merges_two_sessions(after):
    assert len(after(monitors.reviewer_sessions, [(1, 5.0), (7, 5.0)])) == 2
    ((_, session_start, session_end, review_count),) = after(
        monitors.reviewer_sessions, [(4, 5.0)]
    )
    assert (session_start.day, session_end.day, review_count) == (1, 7, 3)
