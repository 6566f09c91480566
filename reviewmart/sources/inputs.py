"""Parquet readers. A data directory stores each table as ``<name>.parquet``, a file or directory.

A data directory may also be a warehouse root. The latest version of its star schema then replaces
the ``stored_*`` tables, so every report can run on the output of the warehouse loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.model import RAW_PRODUCTS, RAW_REVIEWS, WAREHOUSE_COUNTERPART
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Warehouse

# If set, feeds are repartitioned into this many partitions before parsing. This helps when a feed
# has fewer row groups than there are cores, since each row group is read by a single task.
FEED_TASKS_SETTING = "spark.reviewmart.feedTasks"


def get_table_path(data_dir: str, table: Table) -> str:
    """Return the table's path within a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def resolve_table_paths(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[list[str]]:
    """Return each table's paths, resolving star schema tables from a single warehouse snapshot."""
    warehouse_tables = [WAREHOUSE_COUNTERPART.get(table) for table in tables]
    snapshot = Warehouse(spark, data_dir).snapshot() if any(warehouse_tables) else None
    return [
        (
            snapshot.folders(warehouse_table)
            if warehouse_table and snapshot.has(warehouse_table)
            else [get_table_path(data_dir, table)]
        )
        for table, warehouse_table in zip(tables, warehouse_tables)
    ]


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return read_tables(spark, data_dir, table)[0]


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a data directory and return them in the given order."""
    table_paths = zip(tables, resolve_table_paths(spark, data_dir, *tables))
    return [
        spark.read.schema(table.schema).parquet(*paths) for table, paths in table_paths
    ]


def read_feed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a raw feed for parsing. A missing column raises instead of loading as nulls."""
    table.check(spark.read.parquet(get_table_path(data_dir, table)).schema)
    return _repartition_feed(read(spark, data_dir, table))


def read_both_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the review feed and the product feed with :func:`read_feed`."""
    return read_feed(spark, data_dir, RAW_REVIEWS), read_feed(
        spark, data_dir, RAW_PRODUCTS
    )


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table from a data directory as a streaming file source."""
    # The file source rejects a single file path, but accepts a glob matching a file or directory.
    parent, _, name = get_table_path(data_dir, table).rpartition("/")
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _repartition_feed(reader.parquet(f"{parent}/{{{name}}}"))


def _repartition_feed(feed: DataFrame) -> DataFrame:
    num_partitions = feed.sparkSession.conf.get(FEED_TASKS_SETTING, None)
    return feed.repartition(int(num_partitions)) if num_partitions else feed
