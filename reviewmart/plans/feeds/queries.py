"""Queries that read, clean and stage the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart import model
from reviewmart.analytics.reviews import with_review_stats
from reviewmart.functions.dates import timestamp_literal
from reviewmart.jobs import ingest, stage
from reviewmart.operators import records, staging
from reviewmart.operators.frames import labelled, union_all
from reviewmart.operators.splitting import split_chunks_into_lines
from reviewmart.plans import LOAD_TIME
from reviewmart.sources.catalog import register_csv_table, create_scratch_database
from reviewmart.sources.inputs import read, read_feed
from reviewmart.sources.scratch import new_scratch_folder
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Snapshot, Warehouse

_PRODUCT_EXPORT = Table(
    "product_export", model.RAW_PRODUCTS.without("delivered_at"), "csv"
)
_UPLOADS = {
    "reviews": (model.REVIEW_CHUNKS, ingest.REVIEWS),
    "metadata": (model.PRODUCT_CHUNKS, ingest.PRODUCTS),
}


def ingest_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw review records to clean CSV files without the index column and read them back."""
    feed = ingest.from_records(
        read(spark, data_dir, model.REVIEW_RECORDS), model.REVIEW_FILES
    )
    with Warehouse.in_scratch(spark).load() as load:
        ingest.write_clean(load, ingest.REVIEWS, feed)
    return load.read(model.CLEAN_REVIEWS)


def ingest_metadata_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw product records to clean CSV files and read them back."""
    feed = ingest.from_records(
        read(spark, data_dir, model.PRODUCT_RECORDS), model.PRODUCT_FILES
    )
    with Warehouse.in_scratch(spark).load() as load:
        ingest.write_clean(load, ingest.PRODUCTS, feed)
    return load.read(model.CLEAN_PRODUCTS)


def preprocess_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the product feed's missing values, categories, text and JSON-like fields."""
    return staging.clean_products(read_feed(spark, data_dir, model.RAW_PRODUCTS))


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and validate the review feed, and return the staged table."""
    with Warehouse.in_scratch(spark).load() as load:
        stage.stage_reviews(load, read_feed(spark, data_dir, model.RAW_REVIEWS))
    return load.read(model.STAGED_REVIEWS)


def stage_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and validate the product feed, and return the staged table."""
    feed = read_feed(spark, data_dir, model.RAW_PRODUCTS)
    with Warehouse.in_scratch(spark).load() as load:
        stage.stage_products(load, staging.clean_products(feed))
    return load.read(model.STAGED_PRODUCTS)


def standardize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of staged products conformed to the dimension's input schema."""
    staged = staging.staged_products(read_feed(spark, data_dir, model.RAW_PRODUCTS))
    return stage.publish_standardized(staged, timestamp_literal(LOAD_TIME))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field types for each review file to detect schema mismatches."""
    raw_records = read_feed(spark, data_dir, model.REVIEW_RECORDS)
    return records.infer_field_types(raw_records, len(model.REVIEW_FILES.fields))


def csv_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the review CSV files as the typed table ``external_reviews``, without loading them."""
    raw_records = read(spark, data_dir, model.REVIEW_RECORDS)
    return ingest.create_external_table(raw_records, model.EXTERNAL_REVIEWS)


def csv_multiline_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product feed as CSV and read it back, preserving quotes and line breaks."""
    feed = read(spark, data_dir, model.RAW_PRODUCTS)
    return Warehouse.in_scratch(spark).store(_PRODUCT_EXPORT, feed)


def row_arity_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the JSON-like fields of complete product records, and write all records out."""
    raw_records = read_feed(spark, data_dir, model.PRODUCT_RECORDS)
    return ingest.rewrite_records(raw_records, new_scratch_folder(spark).uri)


def split_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploaded files into numbered records. A malformed record invalidates only its first line."""

    def split_upload(chunk_table: Table) -> DataFrame:
        lines = split_chunks_into_lines(read(spark, data_dir, chunk_table))
        return ingest.write_record_table(lines, new_scratch_folder(spark).uri).drop(
            "record_id"
        )

    return union_all(
        labelled(split_upload(chunk_table), feed=feed_name)
        for feed_name, (chunk_table, _) in _UPLOADS.items()
    )


def ingest_csv_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded files of both feeds and return the log of per-file record counts."""
    return union_all(
        labelled(
            _ingest_chunks(spark, data_dir, chunk_table, spec).read(spec.log),
            feed=feed_name,
        )
        for feed_name, (chunk_table, spec) in _UPLOADS.items()
    )


def external_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean product records with review metrics, read in place through two external tables."""
    database = create_scratch_database(spark)
    reader_session = spark.newSession()
    tables = []
    for chunk_table, spec in _UPLOADS.values():
        snapshot = ingest.ingest_uploads(
            read(spark, data_dir, chunk_table), spec, new_scratch_folder(spark).uri
        )
        (folder,) = snapshot.folders(spec.output)
        tables.append(
            reader_session.table(
                register_csv_table(spark, database, spec.output, folder)
            )
        )
    return with_review_stats(*tables)


def _ingest_chunks(
    spark: SparkSession, data_dir: str, chunk_table: Table, spec: ingest.FeedSpec
) -> Snapshot:
    upload_folder = new_scratch_folder(spark)
    ingest.assemble_uploads(read(spark, data_dir, chunk_table), upload_folder.uri)
    snapshot = ingest.ingest_folder(
        spark, spec, upload_folder.uri, new_scratch_folder(spark).uri
    )
    upload_folder.remove()
    return snapshot
