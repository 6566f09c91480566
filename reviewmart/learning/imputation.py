"""Impute missing ratings, helpfulness, categories and prices.

Each function also scores some labelled rows excluded from training and flags them as
``held_out``, so that accuracy can be evaluated on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.analytics.catalogue import primary_category, product_records
from reviewmart.analytics.reviews import with_votes, deduplicate_by_row_index
from reviewmart.functions.numbers import (
    MAX_RATING,
    MIN_RATING,
    clip_estimate,
    in_rating_range,
    whole_stars,
)
from reviewmart.functions.parsing import parse_number
from reviewmart.functions.text import normalize_label, words, words_with_negation
from reviewmart.learning.linear import classify, regress
from reviewmart.operators.staging import nullify_missing_tokens

# Hold out products whose key's MD5 hash starts with one of these digits: a deterministic 3/16 split.
_HELD_OUT_DIGITS = ("0", "1", "2")

# Clip log prices to this magnitude so that exp() stays finite and positive.
_LOG_PRICE_LIMIT = 700.0


def _categorical_terms(**values: Column) -> Column:
    """Encode categorical values as terms like ``brand=acme``."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in values.items())
    )


def _build_examples(
    df: DataFrame,
    key: str,
    terms: Column,
    label: Column,
    in_train_split: Column,
    *extra_columns: Column,
) -> DataFrame:
    is_training = in_train_split & F.isnotnull("label")
    return df.withColumn("label", label).select(
        key,
        terms.alias("terms"),
        "label",
        is_training.alias("training"),
        *extra_columns,
    )


def predict_rating(feed: DataFrame, train_before: Column) -> DataFrame:
    """Predict ratings from review text, training on deliveries before ``train_before``."""
    reviews = deduplicate_by_row_index(
        feed, "summary", "reviewtext", "overall", "delivered_at"
    )
    terms = words_with_negation(F.col("summary"), F.col("reviewtext"))
    label = F.when(in_rating_range(F.col("overall")), F.col("overall"))
    examples = _build_examples(
        reviews, "row_index", terms, label, F.col("delivered_at") < train_before
    )
    rating = clip_estimate(F.col("prediction"), MIN_RATING, MAX_RATING)
    return regress(examples, width=2**15, penalty=1.0).select(
        "row_index", "held_out", rating.alias("predicted_rating")
    )


def predict_helpfulness(feed: DataFrame, train_before: Column) -> DataFrame:
    """Predict a review's share of helpful votes from its text, length and star rating."""
    categorical_terms = _categorical_terms(
        stars=whole_stars(F.col("overall")),
        length=F.floor(F.log2(F.length("reviewtext") + 1) * 2),
    )
    helpful_share = F.try_divide("helpful_votes", "total_votes")
    in_train_split = F.col("delivered_at") < train_before
    reviews = with_votes(
        deduplicate_by_row_index(
            feed, "summary", "reviewtext", "overall", "helpful", "delivered_at"
        )
    )
    terms = words_with_negation(F.col("summary"), F.col("reviewtext"))
    examples = _build_examples(
        reviews,
        "row_index",
        terms,
        helpful_share,
        in_train_split,
        categorical_terms.alias("traits"),
    )
    return regress(examples, width=2**12, penalty=2.0).select(
        "row_index",
        "held_out",
        clip_estimate(F.col("prediction"), 0, 1).alias("predicted_share"),
    )


def _prepare_products(feed: DataFrame, *columns: str) -> DataFrame:
    text_columns = ("title", "description", "brand")
    return nullify_missing_tokens(
        product_records(feed, *text_columns, *columns), text_columns
    )


def _product_terms(**categorical_features: Column) -> Column:
    tokens = words(F.col("title"), F.col("description"))
    return F.concat(
        tokens,
        _categorical_terms(
            brand=normalize_label(F.col("brand")), **categorical_features
        ),
    )


def _is_training_product() -> Column:
    return ~F.substring(F.md5("asin"), 1, 1).isin(*_HELD_OUT_DIGITS)


def predict_category(feed: DataFrame) -> DataFrame:
    """Predict missing product categories from the title, description and brand."""
    products = _prepare_products(feed, "categories")
    examples = _build_examples(
        products, "asin", _product_terms(), primary_category(), _is_training_product()
    )
    predictions = classify(examples, width=2**13, smoothing=0.1)
    return predictions.select(
        "asin", "held_out", F.col("prediction").alias("predicted_category")
    )


def predict_price(feed: DataFrame) -> DataFrame:
    """Predict missing or invalid product prices from the text, brand and category.

    The model fits log prices, so errors are relative and predictions are never negative.
    """
    products = _prepare_products(feed, "categories", "price")
    terms = _product_terms(category=primary_category())
    log_price = F.log(parse_number(F.col("price")))
    examples = _build_examples(
        products, "asin", terms, log_price, _is_training_product()
    )
    estimate = F.exp(
        clip_estimate(F.col("prediction"), -_LOG_PRICE_LIMIT, _LOG_PRICE_LIMIT)
    )
    return regress(examples, width=2**15, penalty=1.0).select(
        "asin",
        "held_out",
        F.when(F.isnotnull("prediction"), estimate).alias("predicted_price"),
    )
