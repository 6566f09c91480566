"""Clean, cast and validate the review and product feeds.

Cleaning and validation are row-level transformations that need no shuffle and work on both batch
and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions import parsing, text
from reviewmart.functions.keys import row_hash, normalize_negative_zero
from reviewmart.functions.numbers import clean_price, whole_stars
from reviewmart.model import JSON_LIKE_FIELDS, PRODUCT_FIELDS, PRODUCT_KEYS, REVIEW_KEYS
from reviewmart.operators.frames import any_null, with_pushdown_barrier, union_all
from reviewmart.operators.screening import (
    accepted,
    row_to_json,
    get_first_error,
    flag_rejects,
)

_SCRUBBED_FIELDS = ("title", "description")
_LABEL_FIELDS = ("categories", "title", "description", "brand")
_DIMENSION_COLUMN_MAPPING = {"imurl": "image_url", "categories": "category"}


def nullify_missing_tokens(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value tokens such as ``N/A`` with null in the given string columns."""
    return df.withColumns({name: text.null_if_missing(F.col(name)) for name in columns})


def deliveries(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count ``review_rows`` and ``product_rows`` for each ``delivered_at`` in either feed."""
    feeds = {"review_rows": reviews, "product_rows": products}
    combined = union_all(
        feed.select("delivered_at", F.lit(1).alias(name))
        for name, feed in feeds.items()
    )
    return combined.groupBy("delivered_at").agg(
        *(F.count(name).alias(name) for name in feeds)
    )


def validate_reviews(feed: DataFrame) -> DataFrame:
    """Cast the review feed, flagging rows with a null key or an unparseable value as rejected.

    Missing values and ratings outside one to five stars are not rejected; the quality checks
    report those. ``overall`` may be numeric or, as in CSV files, a string.
    """
    rating = F.col("overall")
    if dict(feed.dtypes)["overall"] == "string":
        rating = parsing.parse_number(rating)
    typed = with_pushdown_barrier(
        feed,
        votes_fit=parsing.is_int_array(F.col("helpful")),
        stars=whole_stars(rating),
        epoch=parsing.parse_integer(F.col("unixreviewtime")),
        reviewdate=parsing.parse_review_date(F.col("reviewtime")),
    )

    def is_malformed(raw_col: str, parsed_col: str) -> Column:
        return F.isnotnull(raw_col) & F.isnull(parsed_col)

    reject_reason = get_first_error(
        null_key=any_null(REVIEW_KEYS),
        bad_helpful=~F.col("votes_fit"),
        bad_rating=is_malformed("overall", "stars"),
        bad_epoch=is_malformed("unixreviewtime", "epoch"),
        bad_date=is_malformed("reviewtime", "reviewdate"),
    )
    return (
        flag_rejects(typed, reject_reason, record=row_to_json(feed))
        .withColumn(
            "helpful", F.coalesce(parsing.parse_int_array(F.col("helpful")), F.array())
        )
        .drop("votes_fit", "overall", "unixreviewtime", "reviewtime")
        .withColumnsRenamed({"stars": "overall", "epoch": "unixreviewtime"})
    )


def staged_reviews(feed: DataFrame) -> DataFrame:
    """Return the typed rows of the review feed that pass validation."""
    return accepted(validate_reviews(feed))


def clean_products(feed: DataFrame) -> DataFrame:
    """Clean the product feed's text columns without dropping rows.

    Replaces missing-value tokens with null, keeps only the first category, strips special
    characters from titles and descriptions, and rewrites the JSON-like fields. This is not
    idempotent: a cleaned category is no longer a category list.
    """
    scrubbed_cols = {
        name: text.scrub_text(text.strip_whitespace(F.col(name)))
        for name in _SCRUBBED_FIELDS
    }
    rewritten_cols = {
        name: text.rewrite_json_like(F.col(name)) for name in JSON_LIKE_FIELDS
    }
    return nullify_missing_tokens(feed, PRODUCT_FIELDS).withColumns(
        {
            "categories": parsing.first_category(F.col("categories")),
            **scrubbed_cols,
            **rewritten_cols,
        }
    )


def validate_products(cleaned: DataFrame) -> DataFrame:
    """Cast cleaned products, flagging rows with a null key as rejected. Invalid prices become null."""
    label_cols = {name: text.default_if_blank(F.col(name)) for name in _LABEL_FIELDS}
    return flag_rejects(
        cleaned, get_first_error(null_key=any_null(PRODUCT_KEYS))
    ).withColumns({"price": parsing.parse_number(F.col("price")), **label_cols})


def staged_products(feed: DataFrame) -> DataFrame:
    """Return the cleaned, typed rows of the raw product feed that pass validation."""
    return accepted(validate_products(clean_products(feed)))


def with_dimension_names(staged: DataFrame) -> DataFrame:
    """Rename staged product columns to match the product dimension."""
    return staged.withColumnsRenamed(_DIMENSION_COLUMN_MAPPING)


def standardize_products(staged: DataFrame, as_of: Column) -> DataFrame:
    """Conform staged products to the dimension's input schema, with a non-null, non-negative price.

    ``m_hash`` is computed from the staged values, before the price is cleaned.
    """
    price = F.col("price")
    hash_cols = [F.col("title"), normalize_negative_zero(price)]
    hash_cols += map(F.col, ("image_url", "brand", "category"))
    return with_dimension_names(staged).select(
        "record_id",
        "asin",
        "title",
        clean_price(price).alias("price"),
        "image_url",
        "brand",
        "category",
        "delivered_at",
        as_of.alias("dw_ingest_timestamp"),
        row_hash(hash_cols).alias("m_hash"),
    )
