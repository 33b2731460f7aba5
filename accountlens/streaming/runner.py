"""Helpers for reading a source table as a file stream and running a streaming query on it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from accountlens.sources.store import TableStore
from accountlens.sources.tables import Folder, read_parquet_stream, resolve_table_path


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger and micro-batch size settings for a file stream.

    By default the query processes all available files and then stops, which suits a daily run.
    Setting ``every`` to an interval such as ``"10 minutes"`` keeps it running until it is stopped.
    ``files_per_batch`` splits a backlog into micro-batches that are committed separately.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = StreamTrigger()


def read_table_stream(
    spark: SparkSession, folder: Folder, table: str, trigger: StreamTrigger
) -> DataFrame:
    """Read a table from a source folder as a streaming DataFrame."""
    return read_parquet_stream(
        spark, resolve_table_path(spark, folder, table), table, trigger.files_per_batch
    )


def run_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    store: TableStore,
    checkpoint_name: str,
    trigger: StreamTrigger,
    output_mode: str = "append",
) -> None:
    """Call ``on_batch(batch_df, batch_id)`` for each micro-batch until the query terminates.

    On restart, Spark may replay the last batch with the same ID, so ``on_batch`` must be idempotent.
    """
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", store.path(f"_checkpoints/{checkpoint_name}"))
        .trigger(**trigger_options)
        .start()
        .awaitTermination()
    )
