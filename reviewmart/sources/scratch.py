"""Intermediate results, materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reviewmart.session import setting
from reviewmart.sources.folder import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="reviewmart-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new scratch folder on shared storage."""
    return ManagedFolder(spark, f"{get_checkpoint_root(spark)}/reviewmart")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` for reuse, preserving its partitioning and row order."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class ScratchTable:
    """A materialized DataFrame and the aggregate metrics observed while writing it."""

    rows: DataFrame
    totals: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the table's files. Call only when the rows will not be read again."""
        self.folder.remove()


def save(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Write ``df`` to a scratch table, computing the named aggregates in the same pass.

    Unlike a checkpoint, a table gives the planner accurate size statistics and supports column
    pruning, which suits large intermediates and iterative algorithms. The upstream shuffle files
    are no longer needed once it is written, so Spark cleans them up immediately.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(df.sparkSession)
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        (
            df.observe(observation, *metric_columns) if metric_columns else df
        ).write.parquet(folder.uri)
    materialized_df = spark.read.schema(df.schema).parquet(folder.uri)
    return ScratchTable(
        materialized_df, observation.get if metric_columns else {}, folder
    )


def read_scratch_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read scratch tables that share a schema in a single scan."""
    first_df = tables[0].rows
    paths = (table.folder.uri for table in tables)
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)
