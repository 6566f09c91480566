"""Data-quality checks. Each returns its results as a DataFrame and never fails the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.numbers import MAX_RATING, MIN_RATING, in_rating_range
from reviewmart.model import REVIEW_KEYS
from reviewmart.operators import staging
from reviewmart.operators.frames import any_null, union_all
from reviewmart.operators.merge import unmatched
from reviewmart.operators.metrics import value_counts

_LAYERS = ("raw", "staged")


def distinct_parity(rows: DataFrame, column: str) -> DataFrame:
    """Return the raw ``distinct_count`` if it differs from the staged count, otherwise no rows."""
    distinct_values = (
        rows.dropna(subset=column)
        .groupBy(column)
        .agg(*(F.bool_or(layer).alias(layer) for layer in _LAYERS))
    )
    counts = distinct_values.agg(*(F.count_if(layer).alias(layer) for layer in _LAYERS))
    return counts.filter("raw <> staged").select(F.col("raw").alias("distinct_count"))


def rows_lost(rows: DataFrame) -> DataFrame:
    """Return one row with the raw row count minus the staged row count, based on the layer flags."""
    return rows.agg(
        (F.count_if("raw") - F.count_if("staged")).alias("record_count_difference")
    )


def compare_row_counts(source_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return one row with the source row count minus the staged row count."""
    staged_count = staged_df.agg(F.count("*")).scalar()
    return source_df.agg(F.count("*").alias("source_rows")).select(
        (F.col("source_rows") - staged_count).alias("record_count_difference")
    )


def count_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows with any null key in each layer, as ``null_count``. Requires layer flags."""
    counts = rows.filter(any_null(keys)).agg(
        F.count_if("raw").alias("external"), F.count_if("staged").alias("staged")
    )
    return counts.unpivot([], None, "layer", "null_count")


def find_orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the key of each fact row that matches no dimension record, current or expired."""
    return unmatched(facts.select(key), dimension, [key])


def find_out_of_range(
    rows: DataFrame,
    column: str,
    min_value: float = MIN_RATING,
    max_value: float = MAX_RATING,
) -> DataFrame:
    """Return rows whose value is strictly below ``min_value`` or above ``max_value``. Nulls pass the check."""
    return rows.filter(~F.col(column).between(min_value, max_value))


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``key_value`` that occurs more than once, with its ``row_count``."""
    return (
        value_counts(rows, column)
        .filter("row_count > 1")
        .withColumnRenamed(column, "key_value")
    )


def find_null_values(
    rows: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return a ``(row_id, column_name)`` row for each null in the given columns."""
    null_column_names = F.array(*(F.when(F.isnull(name), name) for name in columns))
    return (
        rows.filter(any_null(columns))
        .select(
            F.col(id_column).alias("row_id"),
            F.explode(null_column_names).alias("column_name"),
        )
        .filter("column_name IS NOT NULL")
    )


def find_fully_rejected_keys(
    validated_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each ``(column_name, key_value)`` in a validated feed whose rows were all rejected."""
    return (
        validated_df.select(F.isnull("reason").alias("accepted"), *columns)
        .unpivot("accepted", list(columns), "column_name", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(F.bool_or("accepted").alias("survived"))
        .filter("NOT survived")
        .drop("survived")
    )


def profile(rows: DataFrame) -> DataFrame:
    """Return each column's data type, row count and non-null count, computed in one pass."""
    # Reference columns by position, because a file header can contain arbitrary names.
    positional_df = rows.toDF(
        *(f"column_{index}" for index in range(len(rows.columns)))
    )
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(positional_name).alias("non_null_count"),
        )
        for (name, data_type), positional_name in zip(
            rows.dtypes, positional_df.columns
        )
    )
    return positional_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def with_layer_flags(validated_df: DataFrame) -> DataFrame:
    """Add layer flags to a validated feed: ``raw`` is true for all rows, ``staged`` for accepted rows."""
    return validated_df.withColumns({"raw": F.lit(True), "staged": F.isnull("reason")})


def union_layers(raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Union a raw feed with the staged table written from it, adding ``raw`` and ``staged`` layer flags."""
    layer_dfs = [
        raw_df.withColumn("staged", F.lit(False)),
        staged_df.withColumn("staged", F.lit(True)),
    ]
    return union_all(layer_dfs).withColumn("raw", ~F.col("staged"))


def _reconcile(
    rows: DataFrame, key: str, parity: str, row_count: str, **conditions: Column
) -> DataFrame:
    """Compare a feed's raw and staged layers in one shuffle, returning ``(check_name, amount)`` rows.

    ``parity`` and ``row_count`` are the check names for the differences in distinct key count and
    row count. Each entry in ``conditions`` adds a check that counts all rows matching it.
    """
    counts_by_key = rows.groupBy(key).agg(
        F.expr("count_if(raw) AS raw_rows"),
        F.expr("count_if(staged) AS staged_rows"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    amounts = {
        parity: F.when(
            F.isnotnull(key), F.expr("int(raw_rows > 0) - int(staged_rows > 0)")
        ),
        row_count: F.expr("raw_rows - staged_rows"),
        **{name: F.col(name) for name in conditions},
    }
    totals = counts_by_key.agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    return totals.unpivot([], list(amounts), "check_name", "amount")


def build_load_report(
    reviews: DataFrame, products: DataFrame, facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return the results of the eight load checks, each with its discrepancy as ``amount``.

    Both feeds must have layer flags (see :func:`with_layer_flags`), with missing product keys already null.
    """
    is_staged = F.col("staged")
    has_null_key = any_null(REVIEW_KEYS)
    review_checks = _reconcile(
        reviews,
        key="reviewerid",
        parity="reviewer_parity",
        row_count="review_row_count",
        null_keys_external=F.col("raw") & has_null_key,
        null_keys_staged=is_staged & has_null_key,
        rating_range=is_staged & ~in_rating_range(F.col("overall")),
    )
    product_checks = _reconcile(
        products,
        key="metadataid",
        parity="metadataid_parity",
        row_count="metadata_row_count",
    )
    integrity_check = unmatched(value_counts(facts, "asin"), dimension, ["asin"]).agg(
        F.lit("referential_integrity").alias("check_name"),
        F.sum("row_count").alias("amount"),
    )
    checks = union_all([review_checks, product_checks, integrity_check]).fillna(
        0, "amount"
    )
    return checks.withColumn("passed", F.col("amount") == 0)


def check_feeds(
    reviews: DataFrame, products: DataFrame, facts: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Run :func:`build_load_report` on a star schema and two raw feeds, each read once and staged on the fly."""
    return build_load_report(*build_feed_layers(reviews, products), facts, dimension)


def build_feed_layers(
    reviews: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate the raw review and product feeds and return both with layer flags."""
    return with_layer_flags(staging.validate_reviews(reviews)), with_layer_flags(
        staging.validate_products(staging.clean_products(products))
    )
