"""End-to-end pipeline from raw CSV to a quality-checked star schema and monthly metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.functions.dates import timestamp_literal
from reviewmart.jobs import ingest, reports, stage
from reviewmart.jobs.full_refresh import build_star
from reviewmart.operators import quality
from reviewmart.operators.products import resolve_product_conflicts
from reviewmart.operators.screening import accepted, get_rejected_rows
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Load, Warehouse


def run_project(
    spark: SparkSession,
    review_folder: str,
    product_folder: str,
    output_folder: str,
    load_time: datetime,
    as_records: bool = False,
) -> DataFrame:
    """Ingest, stage, build and check the star schema, then publish and return both monthly reports.

    The input folders contain CSV files or, with ``as_records``, Parquet tables of raw CSV records.
    All outputs are committed atomically, so an interrupted job can safely be rerun.
    """
    as_of = timestamp_literal(load_time)

    def read_csv_feed(
        folder: str, feed_spec: ingest.FeedSpec, records_table: Table
    ) -> ingest.CsvFeed:
        if as_records:
            return ingest.from_records(
                spark.read.schema(records_table.schema).parquet(folder), feed_spec.files
            )
        return ingest.from_files(spark, folder, feed_spec.files)

    def with_delivery_columns(clean_df: DataFrame, id_column: str) -> DataFrame:
        return clean_df.withColumns(
            {id_column: F.lit(None).cast("bigint"), "delivered_at": as_of}
        )

    with Warehouse(spark, output_folder).load() as load:
        ingest.write_clean(
            load,
            ingest.REVIEWS,
            read_csv_feed(review_folder, ingest.REVIEWS, model.REVIEW_RECORDS),
        )
        ingest.write_clean(
            load,
            ingest.PRODUCTS,
            read_csv_feed(product_folder, ingest.PRODUCTS, model.PRODUCT_RECORDS),
        )

        stage.stage_reviews(
            load, with_delivery_columns(load.read(model.CLEAN_REVIEWS), "row_index")
        )
        stage.stage_products(
            load, with_delivery_columns(load.read(model.CLEAN_PRODUCTS), "record_id")
        )

        products = load.save(
            resolve_product_conflicts(load.read(model.STAGED_PRODUCTS))
        ).rows
        load.replace(model.CONFLICTING_PRODUCTS, get_rejected_rows(products))
        build_star(load, accepted(products), as_of)

        _write_quality_report(load)
        monthly_reports = reports.publish_star_metrics(load)
    return reports.union_reports(monthly_reports)


def _write_quality_report(load: Load) -> None:
    reviews = quality.union_layers(
        load.read(model.CLEAN_REVIEWS).select(*model.REVIEW_KEYS),
        load.read(model.STAGED_REVIEWS),
    )
    products = quality.union_layers(
        load.read(model.CLEAN_PRODUCTS).select(*model.PRODUCT_KEYS),
        load.read(model.STAGED_PRODUCTS),
    )
    report = quality.build_load_report(
        reviews, products, load.read(model.FACTS), load.read(model.PRODUCTS)
    )
    load.replace(model.QUALITY_REPORT, report)
