"""Write streams to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Load, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A stream, its target table, and the function that applies a micro-batch to a warehouse."""

    table: Table
    rows: DataFrame
    apply: Callable[[Load, DataFrame], None]

    def start(
        self, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or keep running with ``trigger_interval="5 minutes"``.

        Each batch ID is committed with the batch's changes. If the job stops after that commit but
        before Spark checkpoints the batch, the replayed batch is detected and skipped.
        """
        table_name = self.table.name

        def load_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= warehouse.snapshot().stream_batches.get(table_name, -1):
                return
            with warehouse.load() as load:
                self.apply(load, batch_df)
                load.stream_batches[table_name] = batch_id

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.foreachBatch(load_batch)
            .option("checkpointLocation", warehouse.root.path(f"_streams/{table_name}"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process all available data and return the target table."""
        self.start(warehouse).awaitTermination()
        return warehouse.read(self.table)


def append_state(
    load: Load, state_table: Table, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write to an append-only state table and return its existing rows and the new rows."""
    existing_df = load.read(state_table)
    load.append(state_table, df)
    return existing_df, load.added(state_table)
