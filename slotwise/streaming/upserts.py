"""Apply streaming micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slotwise.session import SKEW_SETTINGS
from slotwise.sources.store import Store, open_store


def create_stream_writer(
    stream: DataFrame, output_dir: str, every: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``output_dir``.

    ``every`` is the trigger interval, such as "5 minutes". Without it, the query processes all
    available data and then stops.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/_progress")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_upserts(
    stream: DataFrame,
    output_dir: str,
    job: str,
    process_batch: Callable[[DataFrame, Store], object],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and commit its writes to the store for ``job``.

    Spark replays the last batch after a failure. The batch id is committed atomically with its
    writes, so a replayed batch is either skipped or reprocessed from the previous committed state.
    """
    root = open_store(stream.sparkSession, output_dir, job).root

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a cloned session, so this does not affect the caller's config.
        for key, value in SKEW_SETTINGS.items():
            batch.sparkSession.conf.set(key, value)
        store = open_store(batch.sparkSession, root, job)
        if batch_id > store.notes.get("batch_id", -1):
            process_batch(batch, store)
            store.commit(batch_id=batch_id)

    return (
        create_stream_writer(stream, root, every)
        .foreachBatch(process_batch_once)
        .start()
    )
