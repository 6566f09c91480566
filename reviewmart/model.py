"""The data model: what arrives, and what the warehouse keeps."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampType,
)

from reviewmart.sources.table import Table, optional, required

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TIMESTAMP = TimestampType()

# Fields of the review and product feeds, in CSV column order.
REVIEW_FIELDS = (
    "reviewerid",
    "asin",
    "reviewername",
    "helpful",
    "reviewtext",
    "overall",
    "summary",
    "unixreviewtime",
    "reviewtime",
)
PRODUCT_FIELDS = (
    "metadataid",
    "asin",
    "salesrank",
    "imurl",
    "categories",
    "title",
    "description",
    "price",
    "related",
    "brand",
)
JSON_LIKE_FIELDS = ("salesrank", "related")

REVIEW_KEYS = ("reviewerid", "asin")
PRODUCT_KEYS = ("metadataid", "asin")
FACT_GRAIN = ("reviewerid", "asin", "date_value", "unixreviewtime")

_REVIEW_STRING_FIELDS = tuple(map(optional, REVIEW_FIELDS))
_PRODUCT_STRING_FIELDS = tuple(map(optional, PRODUCT_FIELDS))
_REVIEW_TYPED_FIELDS = tuple(
    optional(name, DOUBLE) if name == "overall" else optional(name)
    for name in REVIEW_FIELDS
)
_DELIVERED_AT = required("delivered_at", TIMESTAMP)

# CSV feeds. The first column of a review file is the exporter's unnamed row index.

INDEX_COLUMN = "unnamed_index"
REVIEW_FILES = Table(
    "raw_review_files", (optional(INDEX_COLUMN), *_REVIEW_STRING_FIELDS), "csv"
)
PRODUCT_FILES = Table("raw_product_files", _PRODUCT_STRING_FIELDS, "csv")
EXTERNAL_REVIEWS = Table(
    "external_reviews", (optional(INDEX_COLUMN), *_REVIEW_TYPED_FIELDS), "csv"
)
CLEAN_REVIEWS = Table("clean_reviews", _REVIEW_STRING_FIELDS, "csv")
CLEAN_PRODUCTS = Table("clean_products", _PRODUCT_STRING_FIELDS, "csv")

# The same files as unparsed records, one per row. Position 0 is the file header.

_RECORD_FIELDS = (
    required("record_id", BIGINT),
    required("file_name"),
    required("record_pos", BIGINT),
    required("record_text"),
)
REVIEW_RECORDS = Table("review_csv", _RECORD_FIELDS)
PRODUCT_RECORDS = Table("metadata_csv", _RECORD_FIELDS)

# Raw uploaded files, split into chunks at arbitrary offsets.

_CHUNK_FIELDS = (
    required("chunk_id", BIGINT),
    required("file_name"),
    required("chunk_pos", BIGINT),
    required("chunk_text"),
)
REVIEW_CHUNKS = Table("review_files", _CHUNK_FIELDS)
PRODUCT_CHUNKS = Table("metadata_files", _CHUNK_FIELDS)

# Feeds already parsed into columns, with a delivery timestamp on each row.

RAW_REVIEWS = Table(
    "raw_reviews", (required("row_index", BIGINT), *_REVIEW_TYPED_FIELDS, _DELIVERED_AT)
)
RAW_PRODUCTS = Table(
    "raw_metadata",
    (required("record_id", BIGINT), *_PRODUCT_STRING_FIELDS, _DELIVERED_AT),
)

# Staging tables. row_index and record_id are null for rows loaded from CSV files.

STAGED_REVIEWS = Table(
    "staged_reviews",
    (
        optional("row_index", BIGINT),
        required("reviewerid"),
        required("asin"),
        optional("reviewername"),
        optional("helpful", ArrayType(BIGINT)),
        optional("reviewtext"),
        optional("overall", BIGINT),
        optional("summary"),
        optional("unixreviewtime", BIGINT),
        optional("reviewdate", DATE),
        _DELIVERED_AT,
    ),
)
STAGED_PRODUCTS = Table(
    "staged_products",
    (
        optional("record_id", BIGINT),
        required("metadataid"),
        required("asin"),
        optional("salesrank"),
        optional("imurl"),
        optional("categories"),
        optional("title"),
        optional("description"),
        optional("price", DOUBLE),
        optional("related"),
        optional("brand"),
        _DELIVERED_AT,
    ),
)

# Quarantine tables: the rows rejected by each step, with the rejection reason.

_REJECT_FIELDS = (
    required("reason"),
    optional("delivered_at", TIMESTAMP),
    required("record"),
)
_REJECTED_RECORD_FIELDS = (
    *_REJECT_FIELDS,
    optional("file_name"),
    optional("record_pos", BIGINT),
)
REJECTED_REVIEW_RECORDS = Table("rejected_review_records", _REJECTED_RECORD_FIELDS)
REJECTED_PRODUCT_RECORDS = Table("rejected_product_records", _REJECTED_RECORD_FIELDS)
REJECTED_REVIEWS = Table("rejected_reviews", _REJECT_FIELDS)
REJECTED_PRODUCTS = Table("rejected_products", _REJECT_FIELDS)
REJECTED_FACTS = Table("rejected_facts", _REJECT_FIELDS)
CONFLICTING_PRODUCTS = Table("conflicting_products", _REJECT_FIELDS)
REMOVED_FACTS = Table("removed_facts", _REJECT_FIELDS)
REMOVED_VERSIONS = Table("removed_versions", _REJECT_FIELDS)
UNUSABLE_REVIEWS = Table("unusable_reviews", (*RAW_REVIEWS.fields, required("reason")))

# Star schema.

DATES = Table(
    "dates",
    (
        required("date_id"),
        required("date_value", DATE),
        required("year_num", BIGINT),
        required("month_num", BIGINT),
        required("year_month"),
    ),
)
PRODUCTS = Table(
    "products",
    (
        required("asin"),
        optional("title"),
        optional("price", DOUBLE),
        optional("image_url"),
        required("brand"),
        required("category"),
        required("start_date", TIMESTAMP),
        required("end_date", TIMESTAMP),
        required("is_current", BOOLEAN),
    ),
)
FACTS = Table(
    "review_facts",
    (
        required("reviewer_rating_pk"),
        required("reviewerid"),
        required("asin"),
        required("date_id"),
        required("date_value", DATE),
        required("unixreviewtime", BIGINT),
        required("average_rating", DOUBLE),
        required("review_count", BIGINT),
        required("start_date", DATE),
        optional("load_timestamp", TIMESTAMP),
    ),
    monthly_by="date_value",
    cluster_by=("asin",),
)

# Product dimension produced by a full history rebuild, which adds version numbers.
NUMBERED_PRODUCTS = Table(
    PRODUCTS.name, (required("asin"), required("version_no", INT), *PRODUCTS.fields[1:])
)
COMPACT_PRODUCTS = Table(
    "compact_products", (*NUMBERED_PRODUCTS.fields, required("merged_rows", BIGINT))
)

# Load audit tables.

LOAD_COUNTS = (
    "reviews_rejected",
    "products_rejected",
    "dates_inserted",
    "versions_closed",
    "versions_opened",
    "facts_inserted",
    "facts_updated",
)
LOAD_LOG = Table(
    "load_log", (_DELIVERED_AT, *(required(name, BIGINT) for name in LOAD_COUNTS))
)
LOADED_DELIVERIES = Table(
    "refreshed_deliveries",
    (_DELIVERED_AT, optional("review_rows", BIGINT), optional("product_rows", BIGINT)),
)
_FILE_COUNTS = (
    "record_count",
    "broken_count",
    "overlong_count",
    "written_count",
    "padded_count",
    "null_values",
    "written_chars",
)
_INGESTION_LOG_FIELDS = (
    required("file_name"),
    *(required(name, BIGINT) for name in _FILE_COUNTS),
)
REVIEW_INGESTION_LOG = Table("review_ingestion_log", _INGESTION_LOG_FIELDS)
PRODUCT_INGESTION_LOG = Table("product_ingestion_log", _INGESTION_LOG_FIELDS)
QUALITY_REPORT = Table(
    "quality_report",
    (required("check_name"), required("amount", BIGINT), required("passed", BOOLEAN)),
)

# An externally built star schema, stored alongside the feeds as plain Parquet. Its fact table
# still has a foreign key from a legacy model with a separate category dimension.

STORED_DATES = Table("stored_dates", DATES.fields)
STORED_PRODUCTS = Table("stored_products", PRODUCTS.fields)
STORED_FACTS = Table("stored_facts", (*FACTS.fields, optional("categories_id", BIGINT)))
STORED_CATEGORIES = Table(
    "stored_categories",
    (required("categories_id", BIGINT), optional("categories_name")),
)
STORED_REJECTS = Table("stored_rejects", RAW_REVIEWS.fields)
WAREHOUSE_COUNTERPART = {
    STORED_DATES: DATES,
    STORED_PRODUCTS: PRODUCTS,
    STORED_FACTS: FACTS,
}
