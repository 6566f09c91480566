"""Repair the star schema after failed data quality checks, and reprocess quarantined reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.jobs import curate
from reviewmart.operators import facts, merge, repairs
from reviewmart.operators.screening import accepted, get_rejected_rows
from reviewmart.operators.skew import get_latest_per_key
from reviewmart.sources.scratch import save
from reviewmart.sources.warehouse import FILE_PATH_COLUMN, Load


class DuplicateFactKeyError(ValueError):
    """Raised when a key has more than one row in the fact table."""


def repair_star(load: Load) -> None:
    """Deduplicate facts and product versions, close SCD2 validity gaps, and backfill missing dates.

    Removed rows are appended to quarantine tables. A valid star schema keeps its rows unchanged.
    """
    load.require(model.FACTS, model.PRODUCTS, model.DATES)
    existing_facts = load.read(model.FACTS)
    versions = load.read(model.PRODUCTS)
    curate.merge_dates(load, facts.date_dimension(existing_facts))

    validated = load.save(repairs.deduplicate_facts(existing_facts)).rows
    load.replace(model.FACTS, accepted(validated))
    load.append(model.REMOVED_FACTS, get_rejected_rows(validated))

    validated = load.save(repairs.deduplicate_versions(versions)).rows
    load.replace(model.PRODUCTS, repairs.close_validity_gaps(accepted(validated)))
    load.append(model.REMOVED_VERSIONS, get_rejected_rows(validated))

    curate.require_one_current_version(load.read(model.PRODUCTS))
    duplicate = (
        load.read(model.FACTS)
        .groupBy(*model.FACT_GRAIN)
        .count()
        .filter("count > 1")
        .first()
    )
    if duplicate is not None:
        raise DuplicateFactKeyError(str(duplicate))


def reload_rejects(load: Load, rejects: DataFrame, as_of: Column) -> DataFrame:
    """Upsert repairable rejected reviews into the fact table and quarantine the rest again.

    Uses the latest delivery for each key, and never overwrites a fact written on or after that
    delivery's date. Returns all facts, each with its merge ``outcome``.
    """
    validated = repairs.repair_rejected_reviews(rejects)
    load.replace(
        model.UNUSABLE_REVIEWS,
        validated.filter("reason IS NOT NULL").select("sent.*", "reason"),
    )

    aggregates = facts.aggregate_reviews(accepted(validated), "delivered_at")
    latest = get_latest_per_key(aggregates, model.FACT_GRAIN, ["delivered_at"])
    source = save(
        facts.with_fact_columns(latest, F.col("delivered_at")).withColumn(
            "load_timestamp", as_of
        )
    ).rows
    curate.merge_dates(load, facts.date_dimension(source))

    def apply_updates(df: DataFrame) -> DataFrame:
        return merge.update_if_newer(
            df, source, model.FACT_GRAIN, facts.MERGE_UPDATE_COLUMNS, "start_date"
        )

    target = load.read_located(model.FACTS)
    inserts = merge.unmatched(
        source, merge.semi_join(target, source, model.FACT_GRAIN), model.FACT_GRAIN
    )
    inserts = save(
        inserts.select(*model.FACTS.columns, F.lit("inserted").alias("outcome"))
    ).rows
    (files,) = (
        apply_updates(target)
        .filter("outcome = 'updated'")
        .agg(F.collect_set(FILE_PATH_COLUMN))
        .first()
    )
    load.rewrite_files(
        model.FACTS, files, lambda df: apply_updates(df).unionByName(inserts)
    )
    return apply_updates(target.drop(FILE_PATH_COLUMN)).unionByName(inserts)
