"""Repair rules for corrupt star schema tables and for reviews rejected during staging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.parsing import is_int_array
from reviewmart.model import FACT_GRAIN
from reviewmart.operators.products import TRACKED_ATTRIBUTES
from reviewmart.operators.screening import get_first_error, flag_rejects
from reviewmart.operators.skew import RangePartitionedWindow, lookup_join
from reviewmart.operators.staging import validate_reviews


def deduplicate_versions(dimension: DataFrame) -> DataFrame:
    """Accept one version per product and start date: prefer current, then latest end, then lowest attributes."""
    priority = [
        ~F.col("is_current"),
        -F.unix_micros("end_date"),
        *map(F.col, TRACKED_ATTRIBUTES),
    ]
    return _reject_duplicates(
        dimension, ["asin", "start_date"], priority, "rival_version"
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Accept one fact per key: prefer the latest write, then most reviews, then highest rating."""
    priority = [
        -F.unix_date("start_date"),
        F.bitwise_not("review_count"),
        -F.col("average_rating"),
    ]
    return _reject_duplicates(facts, FACT_GRAIN, priority, "repeated_key")


def close_validity_gaps(versions: DataFrame) -> DataFrame:
    """Close each version at the next one's start, if any. Start dates must be unique per product."""
    latest_first = RangePartitionedWindow(["asin"], [F.desc("start_date")])
    with_next = latest_first.highest_before(
        latest_first.split(versions), -F.unix_micros("start_date"), "next"
    )
    next_start = F.timestamp_micros(-F.col("next"))
    repairs = {
        "end_date": F.coalesce(next_start, "end_date"),
        "is_current": F.expr("is_current AND next IS NULL"),
    }
    return with_next.withColumns(repairs).select(*versions.columns)


def repair_rejected_reviews(rejects: DataFrame) -> DataFrame:
    """Fix common errors in rejected reviews and revalidate them, keeping the original row in ``sent``.

    Strips all-zero fractions from epochs, normalizes ISO dates and dates missing a comma, and nulls
    out unparseable votes. Rows that still cannot contribute to a fact are rejected.
    """
    reformatted_date = F.regexp_replace(
        "reviewtime", r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", "$2 $3, $1"
    )
    repairs = {
        "sent": F.struct(*rejects.columns),
        "unixreviewtime": F.regexp_replace("unixreviewtime", r"\.0++\z", ""),
        "reviewtime": F.regexp_replace(
            reformatted_date, r"\A([0-9]{1,2} [0-9]{1,2}) ([0-9]{4})\z", "$1, $2"
        ),
        "helpful": F.when(is_int_array(F.col("helpful")), F.col("helpful")),
    }
    missing_field_error = get_first_error(
        no_date=F.isnull("reviewdate"),
        no_epoch=F.isnull("unixreviewtime"),
        no_rating=F.isnull("overall"),
    )
    return validate_reviews(rejects.withColumns(repairs)).withColumn(
        "reason", F.coalesce("reason", missing_field_error)
    )


def _reject_duplicates(
    df: DataFrame, keys: Sequence[str], priority: Sequence[Column], reason: str
) -> DataFrame:
    """Accept the first row per key in ascending ``priority`` order, and reject the rest.

    Identical rejected rows are collapsed into one, whose record stores their count in ``copies``.
    """
    order_by = [*priority, *map(F.col, df.columns)]
    sort_key = F.struct(
        *(value.alias(f"by_{position}") for position, value in enumerate(order_by))
    )
    row_counts = df.groupBy(*df.columns).count()
    best_per_key = (
        row_counts.groupBy(*keys)
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    is_best = F.isnull("best") | (sort_key == F.col("best"))
    outcome_counts = F.stack(
        F.lit(2),
        F.lit(True),
        is_best.cast("long"),
        F.lit(False),
        F.col("count") - is_best.cast("long"),
    )
    flagged = (
        lookup_join(row_counts, best_per_key, keys)
        .select(*df.columns, outcome_counts.alias("kept", "copies"))
        .filter("copies > 0")
    )
    record = F.to_json(F.struct(*df.columns, "copies"))
    return flag_rejects(flagged, F.when(~F.col("kept"), reason), record).drop(
        "kept", "copies"
    )
