"""Reports on the SCD Type 2 history of the product dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions import dates
from reviewmart.operators import ratings
from reviewmart.operators.frames import union_all
from reviewmart.operators.metrics import aggregate_metrics
from reviewmart.operators.products import TRACKED_ATTRIBUTES
from reviewmart.operators.skew import RangePartitionedWindow, lookup_join

_MICROS_PER_SECOND = 1_000_000


def audit_intervals(dimension: DataFrame, tolerated_gap_seconds: int = 60) -> DataFrame:
    """Find products without exactly one current version, or with overlaps or gaps in their history.

    Each version is compared with the latest end date of the preceding versions (``reach``). Short
    gaps are tolerated because they come from loads that read the clock twice.
    """
    version_window = RangePartitionedWindow(["asin"], ["start_date", "end_date"])
    intervals = dimension.groupBy("asin", "start_date", "end_date").agg(
        F.count("*").alias("copies"), F.count_if("is_current").alias("current")
    )
    with_previous_end = version_window.highest_before(
        version_window.split(intervals), F.col("end_date"), "reach"
    )

    # Duplicates of an interval follow its first row, so their gap also depends on its end date.
    with_gaps = with_previous_end.selectExpr(
        "*",
        "unix_micros(start_date) - unix_micros(reach) AS first_gap",
        "unix_micros(start_date) - unix_micros(greatest(reach, end_date)) AS further_gap",
    )

    def count_rows_with_gap(condition: str) -> Column:
        return F.expr(
            f"sum(if(first_gap {condition}, 1, 0) + if(further_gap {condition}, copies - 1, 0))"
        )

    return (
        with_gaps.groupBy("asin")
        .agg(
            F.sum("copies").alias("version_count"),
            F.sum("current").alias("current_count"),
            count_rows_with_gap("< 0").alias("overlap_count"),
            count_rows_with_gap(
                f"> {tolerated_gap_seconds * _MICROS_PER_SECOND}"
            ).alias("gap_count"),
        )
        .filter("current_count <> 1 OR overlap_count > 0 OR gap_count > 0")
    )


def compact_versions(dimension: DataFrame) -> DataFrame:
    """Merge consecutive versions with identical tracked attributes and number the merged versions."""
    order_by = ["start_date", "end_date", *TRACKED_ATTRIBUTES]
    version_window = RangePartitionedWindow(["asin"], order_by)
    deduplicated = dimension.groupBy("asin", *order_by).agg(
        F.count("*").alias("copies"), F.bool_or("is_current").alias("is_current")
    )
    versions = version_window.highest_before(
        version_window.split(deduplicated), F.struct(*order_by), "previous"
    )

    previous_values = F.struct(*(f"previous.{name}" for name in TRACKED_ATTRIBUTES))
    is_run_start = F.isnull("previous") | (
        previous_values != F.struct(*TRACKED_ATTRIBUTES)
    )
    flagged = versions.withColumn("begins_run", is_run_start.cast("int")).drop(
        "previous"
    )
    numbered = version_window.total_before(flagged, F.col("begins_run"), "earlier_runs")
    version_no = F.expr("int(earlier_runs + begins_run) AS version_no")
    return numbered.groupBy("asin", version_no, *TRACKED_ATTRIBUTES).agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.bool_or("is_current").alias("is_current"),
        F.sum("copies").alias("merged_rows"),
    )


def _with_valid_days(dimension: DataFrame) -> DataFrame:
    """Add the ``first_day`` and ``last_day`` on which each version is valid at midnight UTC."""
    day_bounds = {
        "first_day": dates.last_day_starting_before(F.col("start_date")) + 1,
        "last_day": dates.last_day_starting_before(F.col("end_date")),
    }
    return dimension.withColumns(day_bounds).filter("first_day <= last_day")


def with_valid_interval(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``version_start`` and ``version_end`` from the version valid at the start of each fact's day.

    A product's versions must not overlap. This as-of join sorts fact dates and versions together
    and forward-fills the latest version, which avoids comparing each date with every version.
    """
    interval = F.struct("first_day", "last_day", "start_date", "end_date").alias(
        "interval"
    )
    versions = _with_valid_days(dimension).select(
        "asin", F.col("first_day").alias("date_value"), interval
    )
    event_window = RangePartitionedWindow(
        ["asin"], ["date_value", F.desc_nulls_last("interval")]
    )
    events = event_window.split(
        union_all([versions, facts.select("asin", "date_value").distinct()])
    )
    valid_intervals = (
        event_window.highest_before(events, F.col("interval"), "latest")
        .filter("interval IS NULL AND date_value <= latest.last_day")
        .selectExpr(
            "asin",
            "date_value",
            "latest.start_date AS version_start",
            "latest.end_date AS version_end",
        )
    )
    return lookup_join(facts, valid_intervals, ["asin", "date_value"])


def catalogue_by_month(dimension: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute product count, brand count and mean price per category at each month start in ``calendar``.

    Versions are pre-aggregated by category and month range before the ranges are exploded, so the
    number of exploded rows does not grow with the catalogue.
    """
    months = calendar.select(dates.month_number(F.col("date_value")).alias("month"))
    min_month, max_month = months.agg(F.min("month"), F.max("month")).fillna(0).first()
    first_month = dates.month_number(F.col("first_day") - 1) + 1
    month_ranges = (
        _with_valid_days(dimension)
        .withColumn("first", F.greatest(first_month, F.lit(min_month)))
        .withColumn(
            "last", F.least(dates.month_number(F.col("last_day")), F.lit(max_month))
        )
        .filter("first <= last")
    )
    range_keys = ["category", "first", "last"]

    def get_disjoint_ranges(key_column: str, count_column: str) -> DataFrame:
        """Trim overlaps from each key's month ranges. The calendar bounds the ranges per key."""
        range_window = Window.partitionBy("category", key_column).orderBy(
            "first", "last"
        )
        previous_end = F.max("last").over(
            range_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        distinct_ranges = month_ranges.select(key_column, *range_keys).distinct()
        trimmed = distinct_ranges.withColumn(
            "first", F.greatest("first", previous_end + 1)
        )
        return trimmed.filter("first <= last").select(
            *range_keys, F.lit(1).alias(count_column)
        )

    measure_dfs = [
        get_disjoint_ranges("asin", "product_count"),
        get_disjoint_ranges("brand", "brand_count"),
        month_ranges.filter("price > 0").selectExpr(
            *range_keys, "price", "1 AS prices"
        ),
    ]
    aggregations = [
        F.sum(name).alias(name)
        for name in ("product_count", "brand_count", "price", "prices")
    ]
    return (
        union_all(measure_dfs)
        .groupBy(*range_keys)
        .agg(*aggregations)
        .withColumn("month", F.explode(F.sequence("first", "last")))
        .groupBy("month", "category")
        .agg(*aggregations)
        .join(months, "month", "left_semi")
        .select(
            dates.month_start(F.col("month")).alias("month_start"),
            "category",
            "product_count",
            "brand_count",
            F.try_divide("price", "prices").alias("avg_price"),
        )
    )


def price_changes(dimension: DataFrame) -> DataFrame:
    """Return each product's price changes, considering only positive prices."""
    price_window = RangePartitionedWindow(["asin"], ["changed_at"])
    prices = price_window.split(
        dimension.filter("price > 0")
        .groupBy("asin", F.col("start_date").alias("changed_at"))
        .agg(F.max("price").alias("new_price"))
    )
    return (
        price_window.highest_before(
            prices, F.struct("changed_at", "new_price"), "previous"
        )
        .selectExpr(
            "asin", "changed_at", "previous.new_price AS old_price", "new_price"
        )
        .filter("old_price <> new_price")
    )


def price_change_effect(
    dimension: DataFrame, facts: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compare review volume and rating in the ``window_days`` before and after each price change.

    The day of the change counts as after. The range join is binned into blocks of ``window_days``,
    so each change date is compared with three blocks rather than the product's full history.
    """
    change_day = F.unix_date(dates.utc_day(F.col("changed_at")))
    changes = price_changes(dimension).withColumn("change_day", change_day)

    block = F.floor(F.col("change_day") / window_days)
    probes = (
        changes.select("asin", "change_day")
        .distinct()
        .withColumn("block", F.explode(F.sequence(block - 1, block + 1)))
    )
    daily_totals = ratings.aggregate_ratings(
        facts, "asin", F.unix_date("date_value").alias("day")
    )
    candidates = daily_totals.withColumn(
        "block", F.floor(F.col("day") / window_days)
    ).join(probes, ["asin", "block"])

    aggregations = []
    for period, start_offset, end_offset in (
        ("before", -window_days, -1),
        ("after", 0, window_days - 1),
    ):
        period_filter = (
            f"FILTER (WHERE day - change_day BETWEEN {start_offset} AND {end_offset})"
        )
        aggregations += [
            F.expr(f"sum(total_reviews) {period_filter} AS reviews_{period}"),
            F.expr(
                f"sum(rating_sum) {period_filter} / sum(fact_rows) {period_filter} AS rating_{period}"
            ),
        ]
    effects = candidates.groupBy("asin", "change_day").agg(*aggregations)
    return lookup_join(changes, effects, ["asin", "change_day"]).select(
        "asin",
        "changed_at",
        "old_price",
        "new_price",
        F.zeroifnull("reviews_before").alias("reviews_before"),
        F.zeroifnull("reviews_after").alias("reviews_after"),
        "rating_before",
        "rating_after",
    )


def metrics_as_of_review(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute monthly category metrics using each product's category as of the review date.

    Overlapping versions are resolved by latest start, then by category in ascending order. Both
    sides of the range join are reduced to daily grain first, so the calendar bounds the number of
    rows per product.
    """
    precedence = F.struct((-F.unix_micros("start_date")).alias("age"), "category")
    start_day_window = Window.partitionBy("asin", "first_day").orderBy(
        "precedence", F.desc("last_day")
    )
    superseded_until = F.max("last_day").over(
        start_day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = (
        _with_valid_days(dimension)
        .groupBy("asin", "first_day", "last_day")
        .agg(F.min(precedence).alias("precedence"))
        .withColumn("hidden_until", superseded_until)
        .filter("hidden_until IS NULL OR hidden_until < last_day")
        .withColumnRenamed("asin", "product")
    )
    daily_totals = ratings.aggregate_ratings(facts, "asin", "date_value")
    join_condition = F.expr(
        "asin = product AND date_value BETWEEN first_day AND last_day"
    )
    labelled = (
        daily_totals.join(intervals, join_condition, "left")
        .groupBy("asin", "date_value")
        .agg(
            F.min("precedence")["category"].alias("category"),
            *(F.max(name).alias(name) for name in ratings.TOTAL_COLUMNS),
        )
    )
    month = dates.year_month(F.col("date_value"))
    return aggregate_metrics(labelled.withColumn("year_month", month), "category")
