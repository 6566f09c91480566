"""Tests for warehouse views, repair jobs, and the shuffle and write cost of small updates."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

import pytest
from pyspark.sql import SparkSession

from reviewmart import model
from reviewmart.functions.dates import timestamp_literal
from reviewmart.jobs import curate, repair, stage, views
from reviewmart.jobs.full_refresh import full_refresh
from reviewmart.operators import metrics, staging
from reviewmart.plans import LOAD_TIME
from reviewmart.sources.catalog import create_scratch_database
from reviewmart.sources.inputs import read, read_both_feeds, read_stream
from reviewmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, assert_same_table, expected, collect_tuples
from tests.odd_tables import DELIVERIES, write_table
from tests.test_streams import DIMENSION, JOBS

STAR_TABLES = (model.FACTS, model.PRODUCTS, model.DATES)
LARGE_ROW_COUNT = 6000


def collect_table_rows(warehouse, *tables):
    return [
        sorted(map(repr, collect_tuples(warehouse.read(table)))) for table in tables
    ]


def test_views_on_empty_warehouse_reflect_later_load_across_sessions(
    spark, warehouse, odd_dir
):
    database = create_scratch_database(spark)
    reader_session = spark.newSession()
    views.publish_views(warehouse, database)
    assert reader_session.table(f"{database}.metrics_by_brand").collect() == []

    snapshot = full_refresh(
        *read_both_feeds(spark.newSession(), odd_dir), warehouse.root.uri, LOAD_TIME
    )
    expected_df = metrics.compute_monthly_metrics(
        *map(snapshot.read, STAR_TABLES), "brand"
    )
    assert_same_table(
        reader_session.table(f"{database}.metrics_by_brand").toArrow(),
        expected_df.toArrow(),
    )
    standardized_df = reader_session.table(f"{database}.standardized_products")
    standardized_df = standardized_df.withColumn(
        "dw_ingest_timestamp", timestamp_literal(LOAD_TIME)
    )
    assert_same_table(
        standardized_df.toArrow(), expected(odd_dir, "standardize_products")
    )


def test_repair_reconciles_row_counts_and_is_idempotent(spark, warehouse, odd_dir):
    with warehouse.load() as load:
        curate.adopt_existing_tables(load, odd_dir)
    before = warehouse.snapshot()
    tables = (*STAR_TABLES, model.REMOVED_FACTS, model.REMOVED_VERSIONS)
    results = []
    for _ in range(2):
        with warehouse.load() as load:
            repair.repair_star(load)
        results.append(collect_table_rows(warehouse, *tables))
    assert results[0] == results[1]
    for table, quarantine in (
        (model.FACTS, model.REMOVED_FACTS),
        (model.PRODUCTS, model.REMOVED_VERSIONS),
    ):
        (num_removed,) = (
            warehouse.read(quarantine)
            .selectExpr("sum(int(get_json_object(record, '$.copies')))")
            .first()
        )
        assert (
            num_removed > 0
            and warehouse.read(table).count() + num_removed
            == before.read(table).count()
        )


def test_reload_rejects_persists_expected_facts_and_is_idempotent(
    spark, warehouse, odd_dir
):
    rejects_df = read(spark, odd_dir, model.STORED_REJECTS)
    results = []
    for _ in range(2):
        with warehouse.load() as load:
            curate.adopt_existing_tables(load, odd_dir)
            repair.reload_rejects(load, rejects_df, timestamp_literal(LOAD_TIME))
        results.append(
            collect_table_rows(warehouse, *STAR_TABLES, model.UNUSABLE_REVIEWS)
        )
    assert results[0] == results[1]
    expected_table = expected(odd_dir, "reload_quarantined_reviews")
    assert set(expected_table["outcome"].to_pylist()) == {
        "updated",
        "protected",
        "untouched",
        "inserted",
    }
    assert_same_table(
        warehouse.read(model.FACTS).toArrow(), expected_table.drop_columns("outcome")
    )
    unusable_df = warehouse.read(model.UNUSABLE_REVIEWS)
    assert (
        not unusable_df.isEmpty()
        and unusable_df.drop("reason").exceptAll(rejects_df).isEmpty()
    )
    assert warehouse.read(model.DATES).filter("date_id = '20220105'").count() == 1


@contextmanager
def moved_rows(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Count the rows shuffled and written by Spark jobs run inside the ``with`` block."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = {"shuffled": 0, "written": 0}
    tracker = spark.sparkContext.statusTracker()
    scheduler = jvm_context.dagScheduler()
    first_job_id = scheduler.numTotalJobs()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, range(first_job_id, scheduler.numTotalJobs()))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_metrics = jvm_context.statusStore().lastStageAttempt(stage_id)
        row_counts["shuffled"] += stage_metrics.shuffleWriteRecords()
        row_counts["written"] += stage_metrics.outputRecords()


@pytest.fixture
def frugal(spark) -> SparkSession:
    """Return a session where a few thousand rows exceed the broadcast threshold and per-file row limit."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "200")
    return session


def reviews(row_ids, delivered_at):
    review_dates = (date(2022, 1, 1) + timedelta(row_id % 60) for row_id in row_ids)
    return [
        (
            n,
            f"U{n}",
            f"P{n}",
            None,
            None,
            None,
            1.0,
            None,
            "7",
            f"{review_date:%m %d, %Y}",
            delivered_at,
        )
        for n, review_date in zip(row_ids, review_dates)
    ]


def test_small_upsert_rewrites_only_matching_file(frugal, frame, tmp_path):
    warehouse = Warehouse(frugal, str(tmp_path))

    def run_upsert(row_ids, delivered_at):
        with warehouse.load() as load:
            staged_df = staging.staged_reviews(
                frame(model.RAW_REVIEWS, reviews(row_ids, delivered_at), frugal)
            )
            curate.upsert_facts(load, staged_df, timestamp_literal(delivered_at))
        return set(warehouse.read(model.FACTS).inputFiles())

    files_before = run_upsert(range(LARGE_ROW_COUNT), DELIVERIES[0])
    with moved_rows(frugal) as row_counts:
        files_after = run_upsert([5, 5, LARGE_ROW_COUNT], DELIVERIES[1])
    assert (
        len(files_before - files_after) == 1
        and max(row_counts.values()) < LARGE_ROW_COUNT / 10
    )
    assert_same_rows(
        collect_tuples(warehouse.read(model.FACTS).groupBy("review_count").count()),
        [(1, LARGE_ROW_COUNT), (2, 1)],
    )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "stream_stage_reviews"]
)
def test_small_batch_does_not_shuffle_or_rewrite_large_state(
    frugal, odd_dir, tmp_path, name
):
    build_job, *inputs = JOBS[name]

    def process_delivery(row_ids, delivered_at):
        products = [
            (n, "1", f"P{n + 1}", *[None] * 7, f"{delivered_at}", delivered_at)
            for n in row_ids
        ]
        write_table(
            tmp_path,
            model.RAW_REVIEWS,
            reviews(row_ids, delivered_at),
            part=f"{delivered_at:%m}",
        )
        write_table(tmp_path, model.RAW_PRODUCTS, products, part=f"{delivered_at:%m}")
        input_dfs = (
            (
                read(frugal, odd_dir, t)
                if t is DIMENSION
                else read_stream(frugal, tmp_path, t)
            )
            for t in inputs
        )
        build_job(*input_dfs).catch_up(Warehouse(frugal, str(tmp_path / "warehouse")))

    process_delivery(range(LARGE_ROW_COUNT), DELIVERIES[0])
    with moved_rows(frugal) as row_counts:
        process_delivery([500, LARGE_ROW_COUNT], DELIVERIES[1])
    assert 0 < row_counts["written"] and max(row_counts.values()) < LARGE_ROW_COUNT / 10


def test_staging_writes_both_tables_without_sorting(spark, warehouse, odd_dir):
    jvm_context = spark.sparkContext._jsc.sc()
    with warehouse.load() as load:
        stage.stage_reviews(load, read(spark, odd_dir, model.RAW_REVIEWS))
    jvm_context.listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
