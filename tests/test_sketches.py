"""Compare sketch estimates with exact results on tables large enough to force approximation."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reviewmart import model
from reviewmart.analytics import sketches
from reviewmart.plans.estimates import queries
from reviewmart.sources.inputs import read
from tests.compare import run_sql, collect_tuples


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, samples, odd_dir):
    return samples / "sf0.1" if request.param == "sample" else odd_dir


def index_by_key(table, num_key_columns: int = 2) -> dict:
    values_by_key = {
        row[:num_key_columns]: row[num_key_columns:] for row in collect_tuples(table)
    }
    assert values_by_key
    return values_by_key


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    assert all(
        abs(estimate - exact) <= max(2, 0.05 * exact) for estimate, exact in pairs
    )
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)


def test_reviewer_reach_is_within_tolerance(spark, data_dir):
    exact = index_by_key(
        run_sql(
            data_dir,
            """WITH seen AS (
                SELECT DISTINCT date_trunc('month', date_value) AS month, category, reviewerid
                FROM stored_facts f LEFT JOIN stored_products p ON p.asin = f.asin AND is_current)
            SELECT strftime(m.month, '%Y-%m'), m.category,
                count(*) FILTER (s.month = m.month), count(DISTINCT reviewerid)
            FROM (SELECT DISTINCT month, category FROM seen) m JOIN seen s
                ON s.category IS NOT DISTINCT FROM m.category
                AND date_diff('month', s.month, m.month) BETWEEN 0 AND 11
            GROUP BY ALL""",
        )
    )
    estimated = index_by_key(queries.approx_reviewer_reach(spark, data_dir))
    assert estimated.keys() == exact.keys()
    assert_close_counts(
        [pair for key in exact for pair in zip(estimated[key], exact[key])]
    )


def test_delivery_profile_is_within_tolerance(spark, data_dir):
    column_queries = (
        f"""SELECT delivered_at, '{name}', count(*), count(*) - count({name}), count(DISTINCT {name})
        FROM raw_reviews GROUP BY delivered_at"""
        for name in model.REVIEW_FIELDS
    )
    exact = index_by_key(run_sql(data_dir, " UNION ALL ".join(column_queries)))
    estimated = index_by_key(queries.approx_delivery_profile(spark, data_dir))
    assert {key: row[:2] for key, row in estimated.items()} == {
        key: row[:2] for key, row in exact.items()
    }
    assert_close_counts([(estimated[key][2], exact[key][2]) for key in exact])


def test_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    sorted_prices_sql = """SELECT category, list(price ORDER BY price) FROM stored_products
        WHERE is_current AND price > 0 GROUP BY category"""
    categories = collect_tuples(run_sql(data_dir, sorted_prices_sql))
    estimated = index_by_key(queries.approx_price_quantiles(spark, data_dir))
    assert len(estimated) == 6 * len(categories)
    for category, prices in categories:
        for percentile in (10, 25, 50, 75, 90, 99):
            count, price = estimated[category, percentile]
            target_rank = count * percentile / 100
            tolerance = 0.01 * count + 1
            assert count == len(prices) and price in prices
            assert (
                bisect_left(prices, price) + 1 - tolerance
                <= target_rank
                <= bisect_right(prices, price) + tolerance
            )


def assert_hot_keys(estimated: dict, exact: dict, total_rows: int) -> None:
    assert {
        key for key, (count,) in exact.items() if count >= 0.002 * total_rows
    } <= estimated.keys()
    for key, (estimate,) in estimated.items():
        assert exact[key][0] >= 0.001 * total_rows >= abs(estimate - exact[key][0])


def test_detects_hot_keys(spark, data_dir):
    counts_sql = """SELECT name, value, count(*) FROM (UNPIVOT (SELECT asin, reviewerid, reviewtime
        FROM raw_reviews) ON COLUMNS(*)) GROUP BY ALL"""
    total_rows = read(spark, data_dir, model.RAW_REVIEWS).count()
    estimated = index_by_key(queries.approx_hot_keys(spark, data_dir))
    assert_hot_keys(estimated, index_by_key(run_sql(data_dir, counts_sql)), total_rows)


def test_detects_hot_keys_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 500 = 0 THEN 'hot' WHEN id % 1002 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(1_000_000, numPartitions=6).select(F.expr(key_expr).alias("key"))
    estimated = index_by_key(sketches.hot_keys(df, ["key"], shards=2))
    assert_hot_keys(
        estimated, {("key", "hot"): (2000,), ("key", "warm"): (999,)}, 1_000_000
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    stored_pairs = set(
        collect_tuples(run_sql(data_dir, "SELECT reviewerid, asin FROM stored_facts"))
    )
    incoming_pairs = set(
        collect_tuples(run_sql(data_dir, "SELECT reviewerid, asin FROM raw_reviews"))
    )
    membership = index_by_key(queries.approx_new_review_screen(spark, data_dir))
    assert membership.keys() == {pair for pair in incoming_pairs if None not in pair}
    positives = {pair for pair, (maybe_stored,) in membership.items() if maybe_stored}
    assert incoming_pairs & stored_pairs <= positives
    assert (
        len(positives - stored_pairs)
        <= 0.02 * len(membership.keys() - stored_pairs) + 5
    )


def test_persisted_bloom_filter_uses_few_bytes_per_pair(spark, warehouse):
    pairs_df = spark.range(100_000).selectExpr(
        "md5(string(id)) AS reviewerid", "string(id) AS asin"
    )
    warehouse.store(
        sketches.PAIR_BLOOM_FILTER, sketches.build_pair_bloom_filter(pairs_df)
    )
    (folder,) = warehouse.snapshot().folders(sketches.PAIR_BLOOM_FILTER)
    files = Path(folder.removeprefix("file:")).glob("*.parquet")
    assert sum(file.stat().st_size for file in files) < 3.5 * 100_000
