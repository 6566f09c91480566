"""The product dimension: tracked attributes and source record selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.dates import format_utc_timestamp
from reviewmart.operators.scd2 import SCD2Dimension
from reviewmart.operators.screening import get_first_error, flag_rejects
from reviewmart.operators.skew import lookup_join, get_latest_per_key
from reviewmart.operators.staging import standardize_products, with_dimension_names

TRACKED_ATTRIBUTES = ("title", "price", "image_url", "brand", "category")
PRODUCT_SCD2 = SCD2Dimension(key="asin", tracked=TRACKED_ATTRIBUTES, sparse="image_url")

# A product's latest record is the one that sorts highest on these columns.
RECENCY_COLUMNS = ("delivered_at", "record_id")


def _newest(records: DataFrame, *keys: str) -> DataFrame:
    return get_latest_per_key(
        records.select("asin", *TRACKED_ATTRIBUTES, *RECENCY_COLUMNS),
        keys,
        RECENCY_COLUMNS,
    )


def _standardize_staged(staged: DataFrame) -> DataFrame:
    return standardize_products(staged, F.col("delivered_at"))


def build_initial_versions(staged: DataFrame, as_of: Column) -> DataFrame:
    """Build each product's first version from its latest staged record, keeping the staged price."""
    return PRODUCT_SCD2.initial_load(
        _newest(with_dimension_names(staged), "asin"), as_of
    )


def get_latest_records(standardized: DataFrame) -> DataFrame:
    """Return the latest standardized record per product, as the source for a single refresh."""
    return _newest(standardized, "asin")


def get_latest_source(staged: DataFrame) -> DataFrame:
    """Standardize staged products and apply :func:`get_latest_records`."""
    return get_latest_records(_standardize_staged(staged))


def get_source_per_delivery(staged: DataFrame) -> DataFrame:
    """Return the latest record per product and delivery, as the source for per-delivery refreshes."""
    return _newest(_standardize_staged(staged), "asin", "delivered_at")


def resolve_product_conflicts(staged: DataFrame) -> DataFrame:
    """Deduplicate to one record per product, for a feed without recency information.

    Records with the same category and brand are equivalent for reporting, so the one that sorts
    highest is kept. A product with conflicting labels is rejected rather than resolved arbitrarily.
    """
    labels = ["categories", "brand"]
    other_columns = ["title", "price", "imurl", *RECENCY_COLUMNS]
    merged = staged.groupBy("asin").agg(
        F.max(F.struct(*labels, *other_columns)).alias("kept"),
        F.min(F.struct(*labels)).alias("rival"),
    )
    conflict = get_first_error(conflicting_labels=F.struct(*labels) != F.col("rival"))
    return flag_rejects(merged.select("asin", "kept.*", "rival"), conflict).drop(
        "rival"
    )


def get_current_labels(dimension: DataFrame, *labels: str) -> DataFrame:
    """Return each product's distinct current labels, with the number of ``versions`` that have them.

    A valid dimension has one current version per product; a corrupt one may have any number.
    """
    current = dimension.where("is_current")
    return current.groupBy("asin", *labels).agg(F.count("*").alias("versions"))


def with_current_version(
    df: DataFrame, dimension: DataFrame, *attributes: str
) -> DataFrame:
    """Join rows to each current version of their product. Unknown products get null attributes."""
    current = dimension.where("is_current").select("asin", *attributes)
    return lookup_join(df, current, "asin").select(*df.columns, *attributes)


def with_string_timestamps(versions: DataFrame) -> DataFrame:
    """Format validity timestamps as UTC strings, since pandas and some clients cannot handle year 9999."""
    return versions.withColumns(
        {name: format_utc_timestamp(F.col(name)) for name in ("start_date", "end_date")}
    )


def preview_changes(dimension: DataFrame, source: DataFrame) -> DataFrame:
    """List each attribute that differs between a product's latest versions and its source record.

    ``detected`` is false when either side is null, because a refresh ignores those changes.
    """

    def build_change_struct(name: str) -> Column:
        value_pair = [F.col(name), F.col(f"incoming.{name}")]
        null_pair = [F.lit(None)] * 2
        values = null_pair + value_pair if name == "price" else value_pair + null_pair
        fields = zip(("old_text", "new_text", "old_price", "new_price"), values)
        return F.struct(
            F.lit(name).alias("attribute"),
            *(value.alias(alias) for alias, value in fields),
        )

    compared = PRODUCT_SCD2.compare(PRODUCT_SCD2.newest_versions(dimension), source)
    return (
        compared.where("incoming IS NOT NULL")
        .select(
            "asin", F.inline(F.array(*map(build_change_struct, TRACKED_ATTRIBUTES)))
        )
        .where("NOT (old_text <=> new_text AND old_price <=> new_price)")
        .distinct()
        .selectExpr(
            "*", "(old_text <> new_text OR old_price <> new_price) IS TRUE AS detected"
        )
    )
