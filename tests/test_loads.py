"""Whole loads: what they leave in the warehouse, also when they are stopped and restarted."""

from __future__ import annotations

import pytest

from reviewmart import model
from reviewmart.jobs import curate
from reviewmart.jobs.csv_project import run_project
from reviewmart.jobs.full_refresh import full_refresh, join_star
from reviewmart.jobs.incremental import LateRowsError, load_deliveries
from reviewmart.operators.metrics import compute_monthly_metrics
from reviewmart.plans import LOAD_TIME
from reviewmart.plans.star.queries import incremental_star_load
from reviewmart.sources.inputs import read, read_tables
from reviewmart.sources.warehouse import Load
from tests.brute_force import ReferenceStarSchema
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    expected,
    run_sql,
    collect_tuples,
)
from tests.odd_tables import DELIVERIES, EdgeCaseRowGenerator, write_table

FEEDS = (model.RAW_REVIEWS, model.RAW_PRODUCTS)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def crash_before_publish(patch: pytest.MonkeyPatch, version: int) -> None:
    original_publish = Load.publish

    def publish_or_crash(load: Load) -> None:
        if load.version + 1 == version:
            raise SimulatedCrash
        original_publish(load)

    patch.setattr(Load, "publish", publish_or_crash)


def assert_warehouse_matches(warehouse, reference: ReferenceStarSchema) -> None:
    assert_same_rows(collect_tuples(warehouse.read(model.LOAD_LOG)), reference.log)
    assert_same_rows(collect_tuples(warehouse.read(model.DATES)), reference.dates)
    assert_same_rows(collect_tuples(warehouse.read(model.PRODUCTS)), reference.products)
    assert_same_rows(collect_tuples(warehouse.read(model.FACTS)), reference.facts)
    assert warehouse.read(model.REJECTED_REVIEWS).count() == sum(
        row[1] for row in reference.log
    )


def test_load_log_matches_one_load_per_delivery(spark, samples):
    data_dir = samples / "sf0.01"
    log_df = incremental_star_load(spark, str(data_dir))
    assert_same_rows(
        collect_tuples(log_df), ReferenceStarSchema.after_all_deliveries(data_dir).log
    )


def test_incremental_load_resumes_after_crash(spark, warehouse, odd_dir):
    feeds = read_tables(spark, odd_dir, *FEEDS)
    with warehouse.load() as load:
        curate.adopt_existing_tables(load, odd_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_publish(patch, version=3)
        load_deliveries(*feeds, warehouse.root.uri, at_a_time=1)
    assert collect_tuples(warehouse.read(model.LOAD_LOG).select("delivered_at")) == [
        (DELIVERIES[0],)
    ]
    assert (
        warehouse.read(model.FACTS).agg({"start_date": "max"}).first()[0]
        == DELIVERIES[0].date()
    )

    load_deliveries(*feeds, warehouse.root.uri, at_a_time=3)
    assert_warehouse_matches(
        warehouse, ReferenceStarSchema.after_all_deliveries(odd_dir)
    )

    version = warehouse.snapshot().version
    load_deliveries(*feeds, warehouse.root.uri)
    assert warehouse.snapshot().version == version


def test_incremental_load_handles_backdated_and_single_feed_deliveries(
    spark, warehouse, tmp_path
):
    tables = EdgeCaseRowGenerator(seed=2).tables()
    tables[model.STORED_PRODUCTS] += [
        (*version[:6], DELIVERIES[1], *version[7:])
        for version in tables[model.STORED_PRODUCTS][:20]
    ]
    for feed, skipped_delivery in zip(FEEDS, DELIVERIES[2:]):
        tables[feed] = [row for row in tables[feed] if row[-1] != skipped_delivery]
    for table, rows in tables.items():
        write_table(tmp_path, table, rows)

    with warehouse.load() as load:
        curate.adopt_existing_tables(load, tmp_path)
    load_deliveries(*read_tables(spark, tmp_path, *FEEDS), warehouse.root.uri)
    assert_warehouse_matches(
        warehouse, ReferenceStarSchema.after_all_deliveries(tmp_path)
    )


def test_full_refresh_replaces_star_schema_atomically(spark, warehouse, odd_dir):
    feeds = read_tables(spark, odd_dir, *FEEDS)
    with warehouse.load() as load:
        curate.adopt_existing_tables(load, odd_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_before_publish(patch, version=2)
        full_refresh(*feeds, warehouse.root.uri, LOAD_TIME)
    assert warehouse.snapshot().folders(model.FACTS) == load.folders(model.FACTS)
    assert not warehouse.snapshot().has(model.STAGED_REVIEWS)

    snapshot = full_refresh(*feeds, warehouse.root.uri, LOAD_TIME)
    assert_same_table(
        join_star(snapshot).toArrow(), expected(odd_dir, "build_star_schema")
    )
    assert_same_table(
        snapshot.read(model.DATES).toArrow(), expected(odd_dir, "build_date_dimension")
    )
    reasons = set(collect_tuples(snapshot.read(model.REJECTED_FACTS).select("reason")))
    assert reasons == {("no_date",), ("no_epoch",), ("no_rating",)}

    assert load_deliveries(
        *feeds, warehouse.root.uri
    ).isEmpty(), "nothing is left to load"


def make_single_product_feeds(frame, *timestamps):
    reviews = [
        (n, f"U{n}", "P", *[None] * 3, 5.0, None, "7", "1 2, 2022", ts)
        for n, ts in enumerate(timestamps)
    ]
    products = [
        (n, "1", "P", *[None] * 5, "-5", None, "Acme", ts)
        for n, ts in enumerate(timestamps)
    ]
    return frame(model.RAW_REVIEWS, reviews), frame(model.RAW_PRODUCTS, products)


def test_incremental_load_after_full_refresh_keeps_one_current_version(
    warehouse, frame
):
    full_refresh(
        *make_single_product_feeds(frame, DELIVERIES[0]),
        warehouse.root.uri,
        DELIVERIES[1],
    )
    load_deliveries(
        *make_single_product_feeds(frame, DELIVERIES[0], DELIVERIES[2]),
        warehouse.root.uri,
    )
    star_dfs = [
        warehouse.read(table) for table in (model.FACTS, model.PRODUCTS, model.DATES)
    ]
    assert collect_tuples(star_dfs[1].select("price", "is_current")) == [(5.0, True)]
    assert collect_tuples(compute_monthly_metrics(*star_dfs, "brand")) == [
        ("2022-01", "Acme", 5.0, 2)
    ]


def test_late_rows_raise_without_blocking_other_deliveries(warehouse, frame):
    load_deliveries(
        *make_single_product_feeds(frame, DELIVERIES[0]), warehouse.root.uri
    )
    with pytest.raises(
        LateRowsError, match="2 rows joined the delivery of 2023-01-02 06:00:00"
    ):
        load_deliveries(
            *make_single_product_feeds(frame, DELIVERIES[0], *DELIVERIES[:2]),
            warehouse.root.uri,
        )
    assert warehouse.read(model.LOAD_LOG).count() == 2


def test_rejects_multiple_current_versions(spark, odd_dir):
    with pytest.raises(curate.MultipleCurrentVersionsError):
        curate.require_one_current_version(read(spark, odd_dir, model.STORED_PRODUCTS))


def test_run_project_produces_expected_metrics_from_csv_files(
    spark, warehouse, samples, tmp_path
):
    data_dir = samples / "sf0.01"
    csv_dirs = [
        tmp_path / table.name for table in (model.REVIEW_RECORDS, model.PRODUCT_RECORDS)
    ]
    for csv_dir in csv_dirs:
        csv_dir.mkdir()
        files_sql = f"SELECT file_name, list(record_text ORDER BY record_pos) FROM {csv_dir.name} GROUP BY 1"
        for name, records in collect_tuples(run_sql(data_dir, files_sql)):
            (csv_dir / name).write_bytes("\n".join(records).encode())

    result_df = run_project(spark, *map(str, csv_dirs), warehouse.root.uri, LOAD_TIME)
    assert_same_table(result_df.toArrow(), expected(data_dir, "csv_to_monthly_metrics"))
    query_by_table = {
        model.CLEAN_REVIEWS: "ingest_reviews_csv",
        model.CLEAN_PRODUCTS: "ingest_metadata_csv",
    }
    for table, name in query_by_table.items():
        assert_same_table(warehouse.read(table).toArrow(), expected(data_dir, name))
    assert warehouse.read(model.QUALITY_REPORT).count() == 8
    assert not warehouse.read(model.CONFLICTING_PRODUCTS).isEmpty()
