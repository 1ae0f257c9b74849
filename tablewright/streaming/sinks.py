"""Sinks and trigger helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tablewright.runtime import get_checkpoint_dir


def append_to_table(stream: DataFrame, out_dir: str, table: str) -> DataStreamWriter:
    """Append to a Parquet table exactly once, using Spark's file sink and its commit log."""
    options = {
        "path": f"{out_dir}/{table}",
        "checkpointLocation": f"{out_dir}/checkpoint",
    }
    return stream.writeStream.format("parquet").options(**options)


def apply_updates(
    stream: DataFrame, out_dir: str, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Call ``process_batch`` with a streaming aggregation's updated rows in each micro-batch.

    Rows contain full current values rather than deltas. On restart, Spark replays the last batch
    with the same rows, so upserting them is idempotent.
    """
    get_checkpoint_dir(stream.sparkSession)
    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
    return writer.outputMode("update").foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )


def run_available_now(job: DataStreamWriter) -> None:
    """Process all input that has arrived since the job's last run, then stop."""
    job.trigger(availableNow=True).start().awaitTermination()
