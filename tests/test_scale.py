"""Scalability tests covering skew handling, column pruning and predicate pushdown."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewmart.model import RAW_REVIEWS, STAGED_REVIEWS
from reviewmart.operators import merge, skew
from reviewmart.plans.checks.queries import check_value_range
from reviewmart.plans.registry import discover_queries
from reviewmart.plans.relations.queries import sort_metrics
from reviewmart.sources.inputs import FEED_TASKS_SETTING, read_feed, read_stream
from reviewmart.streaming import star
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    expected,
    get_physical_plan,
    collect_tuples,
)
from tests.conftest import build_stress_session
from tests.odd_tables import DELIVERIES, write_table

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, in a session with low AQE skew thresholds."""
    session = build_stress_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    return session.range(ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS key",
        "id",
        "sha2(string(id), 512) AS payload",
    )


def get_executed_plan(df) -> str:
    df.toArrow()
    return get_physical_plan(df)


def test_lookup_join_triggers_skew_join_unlike_plain_join_with_aggregate(skewed):
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(skewed.join(counts_df, "key", "left"))
    assert "skew=true" in get_executed_plan(skew.lookup_join(skewed, counts_df, "key"))


def test_upsert_triggers_skew_join_for_hot_target_key(skewed):
    source_df = skewed.groupBy("key").agg(
        F.max("id").alias("id"), F.lit("new").alias("payload")
    )
    assert "skew=true" in get_executed_plan(
        merge.upsert(skewed, source_df, ["key"], ["id"])
    )


def test_top_k_per_group_limits_rows_before_shuffle(skewed):
    plan = get_executed_plan(skew.get_top_k_per_group(skewed, ["key"], ["id"], 3))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_range_partitioned_window_matches_plain_window_and_splits_hot_key(skewed):
    df = skewed.drop("payload")
    window = skew.RangePartitionedWindow(["key"], ["id"])
    partitioned_df = window.split(df)
    value = F.hash("id")
    assert (
        partitioned_df.groupBy("_stretch").count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 10
    )

    result_df = window.total_before(
        window.highest_before(partitioned_df, value, "highest"), value, "total"
    )
    preceding = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        F.max(value).over(preceding),
        F.coalesce(F.sum(value).over(preceding), F.lit(0)),
    )
    assert_same_rows(
        collect_tuples(result_df.select("key", "id", "highest", "total")),
        collect_tuples(expected_df),
    )


def test_salted_join_matches_plain_join_and_splits_hot_key(skewed):
    left_df = skewed.filter("id < 900").select("key", "id")
    right_df = left_df.withColumnRenamed("id", "other")
    joined_df = skew.salted_join(left_df, right_df, "key", tile_rows=10)
    assert_same_rows(
        collect_tuples(joined_df), collect_tuples(left_df.join(right_df, "key"))
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.25


@pytest.mark.parametrize("is_dealt_out", [True, False])
def test_feed_is_repartitioned_only_when_configured(
    spark, warehouse, tmp_path, is_dealt_out
):
    spark = spark.newSession()
    if is_dealt_out:
        spark.conf.set(FEED_TASKS_SETTING, "4")
    review = ("U", "P", *[None] * 7, DELIVERIES[0])
    write_table(tmp_path, RAW_REVIEWS, [(index, *review) for index in range(50_000)])
    feed_df = read_feed(spark, tmp_path, RAW_REVIEWS).select("row_index")
    assert ("Exchange" in get_executed_plan(feed_df)) == is_dealt_out
    assert get_scanned_columns(get_executed_plan(feed_df)) == {frozenset({"row_index"})}
    assert feed_df.distinct().count() == feed_df.count() == 50_000

    star.stage_reviews(read_stream(spark, tmp_path, RAW_REVIEWS)).catch_up(warehouse)
    assert warehouse.read(STAGED_REVIEWS).count() == 50_000


@pytest.mark.parametrize(
    "name", ["metrics_by_brand", "scd2_interval_audit", "product_families"]
)
def test_result_survives_executor_loss(spark, odd_dir, name):
    result_df = discover_queries()[name](build_stress_session(spark), odd_dir)
    result_df.toArrow()

    # Simulate executor loss by dropping its shuffle outputs and cached blocks.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_table(result_df.toArrow(), expected(odd_dir, name))


def get_scanned_columns(plan: str) -> set[frozenset[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return {frozenset(re.findall(r"(\w+)#", columns)) for columns in scans}


def test_monthly_metrics_prune_columns_and_push_down_is_current_filter(spark, odd_dir):
    plan = get_physical_plan(sort_metrics(spark, odd_dir))
    assert get_scanned_columns(plan) == {
        frozenset({"asin", "date_id", "average_rating", "review_count"}),
        frozenset({"asin", "category", "is_current"}),
        frozenset({"date_id", "year_month"}),
    }
    assert "EqualTo(is_current,true)" in plan


def test_staging_parses_once_prunes_columns_and_avoids_shuffle(spark, odd_dir):
    plan = get_physical_plan(check_value_range(spark, odd_dir))
    (columns,) = get_scanned_columns(plan)
    assert "reviewtext" not in columns and "Exchange" not in plan
    assert plan.count("RLIKE(helpful") == 1


@pytest.mark.parametrize(
    "name",
    [
        "data_quality_report",
        "check_distinct_parity",
        "check_row_count",
        "check_null_keys",
    ],
)
def test_quality_check_scans_each_feed_once(spark, odd_dir, name):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(discover_queries()[name](spark, odd_dir)),
    )
    assert sum("reviewerid" in columns for columns in scans) == 1
    assert sum("metadataid" in columns for columns in scans) == (
        name != "check_null_keys"
    )
