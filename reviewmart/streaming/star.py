"""Streaming jobs that maintain the staged reviews and the star schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.functions.keys import fingerprint, normalize_negative_zero
from reviewmart.jobs import curate
from reviewmart.jobs.rewriting import replace_rows_by_key
from reviewmart.model import BINARY, DOUBLE, FACT_GRAIN, TIMESTAMP
from reviewmart.operators import facts, products, staging
from reviewmart.operators.merge import semi_join, unmatched
from reviewmart.operators.screening import accepted, get_rejected_rows
from reviewmart.operators.skew import get_latest_per_key
from reviewmart.sources.table import Table, required
from reviewmart.sources.warehouse import Load, Snapshot
from reviewmart.streaming.runner import StreamJob, append_state

DISTINCT_REVIEWS = Table(
    "distinct_reviews",
    (required("fingerprint", BINARY), *model.RAW_REVIEWS.only(*model.REVIEW_FIELDS)),
)
# The fact table, plus the columns needed to merge a delivery's late rows with its earlier ones.
LIVE_FACTS = replace(
    model.FACTS,
    name="live_review_facts",
    fields=(
        *model.FACTS.fields,
        required("rating_hundredths", DOUBLE),
        required("delivered_at", TIMESTAMP),
    ),
)
LIVE_PRODUCTS = replace(model.NUMBERED_PRODUCTS, name="live_products")
# Each product's record from every delivery, even if unchanged: a late-arriving record can turn
# any of them into a new version.
PRODUCT_SIGHTINGS = Table(
    "product_sightings",
    (
        *model.PRODUCTS.only("asin", *products.TRACKED_ATTRIBUTES),
        *model.RAW_PRODUCTS.only(*products.RECENCY_COLUMNS),
    ),
)


def stage_reviews(feed: DataFrame) -> StreamJob:
    """Append valid, typed reviews to the staging table and quarantine the rest."""

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        load.append_screened(model.STAGED_REVIEWS, model.REJECTED_REVIEWS, batch_df)

    return StreamJob(
        model.STAGED_REVIEWS, staging.validate_reviews(feed), process_batch
    )


def count_staging_outcomes(snapshot: Snapshot) -> DataFrame:
    """Count each delivery's accepted reviews and its rejected reviews by reason."""
    staged_df = snapshot.read(model.STAGED_REVIEWS).selectExpr(
        "delivered_at", "'accepted' AS outcome"
    )
    outcomes_df = staged_df.union(
        snapshot.read(model.REJECTED_REVIEWS).select("delivered_at", "reason")
    )
    return outcomes_df.groupBy("delivered_at", "outcome").agg(
        F.count("*").alias("row_count")
    )


def distinct_reviews(feed: DataFrame) -> StreamJob:
    """Deduplicate reviews, keeping the first occurrence no matter how late duplicates arrive.

    The output table doubles as the state: a batch reads only its fingerprint column. Unlike with
    streaming ``dropDuplicates``, duplicates within a batch are combined before the shuffle.
    """
    fingerprint_columns = [
        F.col(name) for name in model.REVIEW_FIELDS if name != "overall"
    ]
    fingerprint_columns.append(normalize_negative_zero(F.col("overall")))

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        incoming_df = load.save(batch_df.dropDuplicates(["fingerprint"])).rows
        existing_df = semi_join(
            load.read(DISTINCT_REVIEWS).select("fingerprint"),
            incoming_df,
            ["fingerprint"],
        )
        load.append(
            DISTINCT_REVIEWS, unmatched(incoming_df, existing_df, ["fingerprint"])
        )

    stream_df = feed.select(
        fingerprint(fingerprint_columns).alias("fingerprint"), *model.REVIEW_FIELDS
    )
    return StreamJob(DISTINCT_REVIEWS, stream_df, process_batch)


def upsert_facts(feed: DataFrame) -> StreamJob:
    """Upsert into the fact table, taking each key's measures from its latest delivery."""

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        load.append(model.REJECTED_REVIEWS, get_rejected_rows(batch_df))
        aggregates = curate.aggregate_staged_reviews(
            load, accepted(batch_df), "delivered_at"
        )
        incoming_df = facts.complete(aggregates.rows).withColumn(
            "load_timestamp", F.col("delivered_at")
        )

        def merge_facts(existing_df: DataFrame) -> DataFrame:
            return _resolve_latest_facts(
                existing_df.select(*incoming_df.columns).union(incoming_df)
            )

        replace_rows_by_key(
            load,
            LIVE_FACTS,
            incoming_df,
            FACT_GRAIN,
            merge_facts,
            aggregates.totals["months"],
        )

    stream_df = staging.validate_reviews(feed).drop(
        "reviewername", "helpful", "reviewtext", "summary"
    )
    return StreamJob(LIVE_FACTS, stream_df, process_batch)


def _resolve_latest_facts(aggregates_df: DataFrame) -> DataFrame:
    """Return one fact per key by summing the partial aggregates of its latest delivery.

    Each key has at most one stored aggregate, plus one new aggregate per delivery.
    """
    key_window = Window.partitionBy(*FACT_GRAIN)
    timestamp_bounds = {
        "load_timestamp": F.min("load_timestamp").over(key_window),
        "latest": F.max("delivered_at").over(key_window),
    }
    latest_df = (
        aggregates_df.withColumns(timestamp_bounds)
        .filter("delivered_at = latest")
        .groupBy(*FACT_GRAIN, "delivered_at", "load_timestamp")
        .agg(*facts.sum_review_aggregates())
    )
    return facts.with_fact_columns(latest_df, F.col("delivered_at"))


def product_versions(feed: DataFrame) -> StreamJob:
    """Maintain the SCD Type 2 product dimension. A change to or from null also creates a version.

    The history of each product in a batch is rebuilt, so late records are ordered correctly.
    """
    scd2 = replace(products.PRODUCT_SCD2, null_safe=True)

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        load.append(model.REJECTED_PRODUCTS, get_rejected_rows(batch_df))
        source_df = products.get_source_per_delivery(accepted(batch_df))
        existing_df, incoming_df = append_state(load, PRODUCT_SIGHTINGS, source_df)

        history_df = semi_join(existing_df, incoming_df, ["asin"]).union(incoming_df)
        versions_df = scd2.replay(
            get_latest_per_key(history_df, ["asin", "delivered_at"], ["record_id"])
        )
        replace_rows_by_key(
            load, LIVE_PRODUCTS, incoming_df, ["asin"], lambda _: versions_df
        )

    validated_df = staging.validate_products(staging.clean_products(feed))
    stream_df = validated_df.drop("description", *model.JSON_LIKE_FIELDS)
    return StreamJob(LIVE_PRODUCTS, stream_df, process_batch)
