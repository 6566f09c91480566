"""Joins, rankings and windows for skewed data, where one key can have a third of all rows.

The preferred mitigation is to aggregate before joining, which most reports do. These helpers
cover cases where the individual rows of a hot key must be preserved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.sources.scratch import save

_KEY_HASH_COLUMN = "_key_hash"
_RANGE_ID_COLUMN = "_stretch"
_CARRYOVER_COLUMN = "_carried"


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with few rows per key.

    Spark broadcasts ``lookup`` if it is small enough, and otherwise splits skewed partitions of
    ``df``. Skew join optimization requires both sides to read directly from a shuffle, which a side
    just aggregated on the key does not. Adding the key's hash to the join keys forces that shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.xxhash64(*keys)
    left = df.withColumn(_KEY_HASH_COLUMN, key_hash)
    right = lookup.withColumn(_KEY_HASH_COLUMN, key_hash)
    return left.join(right, [_KEY_HASH_COLUMN, *keys], how).drop(_KEY_HASH_COLUMN)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Each key's left rows are salted into buckets of about ``tile_rows`` rows, and its right rows
    are replicated to every bucket, which spreads the key's output across many tasks.
    """
    bucket_counts = left.groupBy(key).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    hot_keys = bucket_counts.filter("tiles > 1")
    num_buckets = F.coalesce("tiles", F.lit(1))
    salted = lookup_join(left, hot_keys, key).withColumn(
        "tiles", F.pmod(F.xxhash64(*left.columns), num_buckets)
    )
    replicated = lookup_join(right, hot_keys, key).withColumn(
        "tiles", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Set the partition count explicitly because the input size understates the join's cost.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted.repartition(num_partitions, key, "tiles")
        .join(replicated, [key, "tiles"])
        .drop("tiles")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Each task shuffles one row per key."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order_by)).alias("_newest")
    )
    return latest.select(*keys, "_newest.*")


def plurality_vote(label: str, votes: str) -> Column:
    """Aggregate to the non-null label with the most votes, breaking ties by ascending label."""
    sort_key = F.struct((-F.col(votes)).alias("against"), F.col(label).alias("label"))
    return F.min(F.when(F.col(label).isNotNull(), sort_key))["label"]


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``place``.

    Spark also applies this limit before the shuffle for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Running aggregates over each key's ordered rows, without sending a whole key to one task.

    :meth:`split` partitions the table into ranges of similar size, so a hot key can span several.
    A window runs within each range and is combined with the carryover from the key's preceding
    ranges. Rows must be unique on ``keys`` and ``order``, so aggregate duplicates to counts first.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign range ids and materialize the result, because range boundaries are nondeterministic."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return save(
            partitioned.withColumn(_RANGE_ID_COLUMN, F.spark_partition_id())
        ).rows

    def highest_before(
        self, df: DataFrame, value: Column, output_column: str
    ) -> DataFrame:
        """Add the maximum of ``value`` over the key's preceding rows; null on its first row."""
        return self._before(df, F.max, F.greatest, value, output_column)

    def total_before(
        self, df: DataFrame, value: Column, output_column: str
    ) -> DataFrame:
        """Add the sum of ``value`` over the key's preceding rows; 0 on its first row."""
        return self._before(df, F.sum, _add_null_safe, value, output_column)

    def _before(
        self,
        df: DataFrame,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        value: Column,
        output_column: str,
    ) -> DataFrame:
        range_keys = [*self.keys, _RANGE_ID_COLUMN]
        preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
        across_ranges = preceding_window.partitionBy(*self.keys).orderBy(
            _RANGE_ID_COLUMN
        )
        within_range = preceding_window.partitionBy(*range_keys).orderBy(*self.order)
        carryover = (
            df.groupBy(*range_keys)
            .agg(aggregate(value).alias(_CARRYOVER_COLUMN))
            .withColumn(
                _CARRYOVER_COLUMN,
                aggregate(F.col(_CARRYOVER_COLUMN)).over(across_ranges),
            )
            .filter(F.col(_CARRYOVER_COLUMN).isNotNull())
        )
        # Only a range's first key can have a carryover, so at most one row per partition is broadcast.
        return (
            df.join(F.broadcast(carryover), range_keys, "left")
            .withColumn(
                output_column,
                combine(F.col(_CARRYOVER_COLUMN), aggregate(value).over(within_range)),
            )
            .drop(_CARRYOVER_COLUMN)
        )


def _add_null_safe(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
