"""Incremental load: apply pending deliveries to an existing star schema.

The result is equivalent to loading each delivery separately, oldest first, with its ``delivered_at``
as the load time. Late-arriving reviews make nearly every delivery touch nearly every month, so
deliveries are processed in batches and the fact table is scanned once per batch.
A batch's changes and log rows are committed atomically, so a restart never sees a partial delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.functions.dates import format_utc_timestamp
from reviewmart.jobs import curate
from reviewmart.operators import facts, staging
from reviewmart.operators.frames import union_all
from reviewmart.operators.products import PRODUCT_SCD2, get_source_per_delivery
from reviewmart.operators.screening import accepted, get_rejected_rows
from reviewmart.sources.scratch import ScratchTable, checkpoint
from reviewmart.sources.warehouse import Load, Snapshot, Warehouse


class LateRowsError(ValueError):
    """Raised when rows were added to a delivery after it was loaded."""


def load_deliveries(
    reviews: DataFrame, products: DataFrame, warehouse_folder: str, at_a_time: int = 12
) -> DataFrame:
    """Load every delivery of the feeds that the warehouse has not had yet, and return the log.

    A delivery is loaded once, so it must be complete when it appears in a feed. If one has grown
    since, :class:`LateRows` is raised after the waiting ones are loaded.
    A stop loses the work on at most ``at_a_time`` deliveries.
    """
    if at_a_time < 1:
        raise ValueError("at_a_time must be at least 1")
    model.RAW_REVIEWS.check(reviews.schema)
    model.RAW_PRODUCTS.check(products.schema)
    warehouse = Warehouse(reviews.sparkSession, warehouse_folder)
    deliveries = checkpoint(staging.deliveries(reviews, products))

    has_more = True
    while has_more:
        pending = _next_pending_deliveries(
            deliveries, warehouse.snapshot(), at_a_time + 1
        )
        batch = pending[:at_a_time]
        has_more = len(pending) > at_a_time
        if batch:
            with warehouse.load() as load:
                _load(
                    load,
                    reviews.filter(_is_in_deliveries(batch)),
                    products.filter(_is_in_deliveries(batch)),
                    batch,
                )
                load.append(
                    model.LOADED_DELIVERIES, deliveries.filter(_is_in_deliveries(batch))
                )
    _require_no_late_rows(deliveries, warehouse.read(model.LOADED_DELIVERIES))
    return warehouse.read(model.LOAD_LOG)


def _require_no_late_rows(deliveries: DataFrame, loaded: DataFrame) -> None:
    joined = deliveries.join(
        loaded.toDF("delivered_at", "reviews_then", "products_then"), "delivered_at"
    )
    late_count = F.expr(
        "greatest(review_rows - reviews_then, 0) + greatest(product_rows - products_then, 0)"
    )
    violations = joined.select(
        format_utc_timestamp(F.col("delivered_at")).alias("time"),
        late_count.alias("rows"),
    ).filter("rows > 0")
    if earliest := violations.orderBy("time").first():
        raise LateRowsError(
            f"{earliest.rows} rows joined the delivery of {earliest.time} UTC after it was loaded; "
            "give them a later delivered_at, or run a full refresh"
        )


def _next_pending_deliveries(
    deliveries: DataFrame, snapshot: Snapshot, limit: int
) -> list[int]:
    """Return the timestamps of the next ``limit`` pending deliveries, in epoch microseconds."""
    loaded = union_all(
        snapshot.read(table) for table in (model.LOAD_LOG, model.LOADED_DELIVERIES)
    )
    pending = (
        deliveries.join(loaded, "delivered_at", "left_anti")
        .orderBy("delivered_at")
        .limit(limit)
    )
    return [row[0] for row in pending.select(F.unix_micros("delivered_at")).collect()]


def _timestamp_literals(timestamps: Sequence[int]) -> list[Column]:
    return [F.expr(f"timestamp_micros({ts})") for ts in timestamps]


def _is_in_deliveries(timestamps: Sequence[int]) -> Column:
    return F.col("delivered_at").isin(_timestamp_literals(timestamps))


def _load(
    load: Load, reviews: DataFrame, products: DataFrame, batch: Sequence[int]
) -> None:
    """Apply a batch of deliveries to the fact and dimension tables, and log changes per delivery."""
    reviews = staging.validate_reviews(reviews)
    products = staging.validate_products(staging.clean_products(products))
    load.append(model.REJECTED_REVIEWS, get_rejected_rows(reviews))
    load.append(model.REJECTED_PRODUCTS, get_rejected_rows(products))

    aggregates = curate.aggregate_staged_reviews(
        load, accepted(reviews), "delivered_at"
    )
    new_dates = curate.merge_dates(load, _days_by_first_delivery(aggregates.rows))
    dimension = _refresh_products(load, accepted(products), batch)

    changes = [
        load.spark.range(1).select(
            F.explode(F.array(*_timestamp_literals(batch))).alias("delivered_at")
        ),
        load.added(model.REJECTED_REVIEWS).selectExpr(
            "delivered_at", "1 AS reviews_rejected"
        ),
        load.added(model.REJECTED_PRODUCTS).selectExpr(
            "delivered_at", "1 AS products_rejected"
        ),
        new_dates.selectExpr("delivered_at", "1 AS dates_inserted"),
        dimension.filter("closed").selectExpr(
            "end_date AS delivered_at", "1 AS versions_closed"
        ),
        dimension.filter("opened").selectExpr(
            "start_date AS delivered_at", "1 AS versions_opened"
        ),
        _upsert_facts(load, aggregates, _version_counts(dimension, batch)),
    ]
    counts = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in model.LOAD_COUNTS
    ]
    load.append(model.LOAD_LOG, union_all(changes).groupBy("delivered_at").agg(*counts))


def _days_by_first_delivery(aggregates: DataFrame) -> DataFrame:
    by_date = aggregates.filter("date_value IS NOT NULL").groupBy("date_value")
    return facts.with_date_attributes(
        by_date.agg(F.min("delivered_at").alias("delivered_at"))
    )


def _refresh_products(load: Load, staged: DataFrame, batch: Sequence[int]) -> DataFrame:
    """Write the refreshed SCD2 dimension and return it with its ``opened`` and ``closed`` flags."""
    dimension = load.read(model.PRODUCTS)
    source = load.save(get_source_per_delivery(staged)).rows

    # Backdated deliveries (at or before the latest stored start_date) must be applied one at a time.
    latest_start = dimension.agg(F.unix_micros(F.max("start_date"))).first()[0]
    backdated = [ts for ts in batch if latest_start is not None and ts <= latest_start]
    for sub_batch in filter(
        None, [*([ts] for ts in backdated), batch[len(backdated) :]]
    ):
        updates = source.filter(_is_in_deliveries(sub_batch))
        first_changes = load.save(PRODUCT_SCD2.first_changes(dimension, updates)).rows
        dimension = load.save(PRODUCT_SCD2.catch_up(first_changes, updates)).rows
    load.replace(model.PRODUCTS, dimension)
    return dimension


def _version_counts(dimension: DataFrame, batch: Sequence[int]) -> DataFrame:
    """Count each product's current ``versions`` after each delivery."""

    def count_as_of(ts: int) -> Column:
        return F.expr(f"""named_struct(
                'delivered_at', timestamp_micros({ts}),
                'versions', count_if(
                    (NOT opened OR unix_micros(start_date) <= {ts})
                    AND (is_current OR unix_micros(end_date) > {ts})))""")

    by_product = dimension.filter("is_current OR closed").groupBy("asin")
    return by_product.agg(F.array(*map(count_as_of, batch)).alias("counts")).select(
        "asin", F.inline("counts")
    )


def _upsert_facts(
    load: Load, aggregates: ScratchTable, version_counts: DataFrame
) -> DataFrame:
    """Upsert review aggregates into the fact table and return insert and update counts by delivery.

    Measures come from each key's latest delivery. A new key counts as an insert in its first delivery.
    """
    latest = F.max_by(
        F.struct("delivered_at", "rating_hundredths", "review_count"), "delivered_at"
    )
    per_key = (
        facts.complete(aggregates.rows)
        .groupBy(*model.FACT_GRAIN)
        .agg(
            latest.alias("last"),
            F.sort_array(F.collect_list("delivered_at")).alias("deliveries"),
        )
        .selectExpr(
            *model.FACT_GRAIN, "last.*", "deliveries", "deliveries[0] AS load_timestamp"
        )
    )
    fact_rows = facts.with_fact_columns(per_key, F.col("delivered_at"))
    source = load.save(facts.scale_by_version_count(fact_rows, version_counts)).rows

    existing_keys = curate.merge_facts(load, source, aggregates.totals["months"])
    return (
        source.join(existing_keys, list(model.FACT_GRAIN), "left")
        .select("count", F.posexplode("deliveries").alias("turn", "delivered_at"))
        .selectExpr(
            "delivered_at",
            "int(count IS NULL AND turn = 0) AS facts_inserted",
            "coalesce(count, int(turn > 0)) AS facts_updated",
        )
    )
