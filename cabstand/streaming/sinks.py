"""Exactly-once streaming writes to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabstand.scratch import temporarily_materialized
from cabstand.warehouse.catalog import Warehouse
from cabstand.warehouse.table import StoredTable


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    on_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `on_batch` with each micro-batch and an idempotency key that is stable across retries."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint restarts batch IDs at 0 but has a new query ID, so its batches are not mistaken for retries.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        on_batch(batch, f"{name}-{query_id}-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.queryName(f"{warehouse.database}_{name}")
        .outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.root / f"_streams/{name}"))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def merge_batch(
    table: StoredTable,
    batch: DataFrame,
    name: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by a batch with `combine(existing_rows, batch)`, at most once per `name`."""
    table.recover()
    with temporarily_materialized(batch) as incoming:
        if partitions := table.partitions_of(incoming):
            table.write(
                combine(table.read_partitions(partitions), incoming),
                replacing=partitions,
                once=name,
            )
