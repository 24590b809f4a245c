"""Streaming sinks with exactly-once output across restarts.

Each query stores its checkpoint in its output directory so that the two stay in sync. Without a
trigger interval, it processes the available data and stops; with one, such as ``"30 seconds"``, it
keeps running.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txnlab.session import override_shuffle_partitions
from txnlab.sources.outputs import overwrite_output

STATE_PARTITIONS = 4


def start_append_sink(
    stream_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet dataset. Readers see only committed micro-batches."""
    return _with_trigger_and_checkpoint(
        stream_df.writeStream.format("parquet"), folder, trigger_interval
    ).start(folder)


def start_overwrite_sink(
    aggregated_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Overwrite a dataset with a streaming aggregate after each micro-batch.

    Rows are partially aggregated before the shuffle, so state stays small regardless of input size.
    The query uses ``state_partitions`` state stores instead of one per default shuffle partition.
    """
    writer = aggregated_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, _: overwrite_output(batch_df, folder, "parquet", warn=False)
    )
    # A streaming query copies the session configuration when it starts.
    with override_shuffle_partitions(aggregated_df.sparkSession, state_partitions):
        return _with_trigger_and_checkpoint(writer, folder, trigger_interval).start()


def start_foreach_batch_sink(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its 1-based batch number.

    The last micro-batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    return _with_trigger_and_checkpoint(writer, folder, trigger_interval).start()


def _with_trigger_and_checkpoint(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> DataStreamWriter:
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{folder}/_progress")
