"""Publish the monthly metrics as views and CSV files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewmart.model import BIGINT, DATES, DOUBLE, FACTS, PRODUCTS
from reviewmart.operators import metrics
from reviewmart.operators.frames import labelled, union_all
from reviewmart.sources.csv_files import read_csv
from reviewmart.sources.scratch import checkpoint
from reviewmart.sources.table import Table, optional, required
from reviewmart.sources.warehouse import Load

LABELS = ("category", "brand")


def metrics_table(label: str, as_csv: bool = True) -> Table:
    """Return the table definition for monthly metrics by ``label``. The view uses the same name."""
    fields = (
        optional("year_month"),
        optional(label),
        required("avg_review_rating", DOUBLE),
        required("total_reviews", BIGINT),
    )
    return Table(f"metrics_by_{label}", fields, "csv" if as_csv else "parquet")


def publish_metrics(load: Load, metrics_df: DataFrame, label: str) -> DataFrame:
    """Sort and materialize the metrics once, export them as CSV and register a temp view."""
    table = metrics_table(label)
    sorted_df = checkpoint(metrics.sort_metrics(metrics_df, label))
    load.replace(table, sorted_df)
    sorted_df.createOrReplaceTempView(table.name)
    return load.spark.table(table.name)


def publish_star_metrics(load: Load) -> dict[str, DataFrame]:
    """Publish the warehouse's metrics by category and by brand, from one pass over its facts."""
    load.require(FACTS, PRODUCTS, DATES)
    monthly_totals = load.save(
        metrics.aggregate_product_months(load.read(FACTS), load.read(DATES))
    ).rows
    dimension = load.read(PRODUCTS)
    return {
        label: publish_metrics(
            load,
            metrics.compute_metrics_by_label(monthly_totals, dimension, label),
            label,
        )
        for label in LABELS
    }


def union_reports(reports_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union monthly reports, identifying each row by its ``dimension`` and ``label``."""
    return union_all(
        labelled(df.withColumnRenamed(label, "label"), dimension=label)
        for label, df in reports_by_label.items()
    )


def trend_from_export(
    spark: SparkSession, folder: str, label: str, k: int = 2
) -> DataFrame:
    """Return time series for the top ``k`` labels from exported metrics instead of the star schema."""
    exported = read_csv(spark, [folder], metrics_table(label).schema, line_end=None)
    return metrics.get_top_label_trends(exported, label, k)
