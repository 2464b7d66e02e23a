"""Shared micro-batch runner for all streaming jobs.

Billing corrections can arrive months late and must still be applied, so there are no watermarks. State
is kept in the store's tables instead, and every batch handler is idempotent.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendspark import filesystem
from spendspark.scratch import scratch_scope
from spendspark.sinks.store import Store
from spendspark.sinks.tables import BatchId


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_handler: Callable[[DataFrame, BatchId], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and its id, resuming from the checkpoint for ``name``.

    With a ``trigger_interval`` such as ``"1 hour"``, the query runs indefinitely. Otherwise it stops after
    processing all currently available data.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        stream_id = json.loads(
            filesystem.read_text(store.spark, f"{store.checkpoint(name)}/metadata")
        )["id"]
        with scratch_scope(store.spark):
            batch_handler(batch, BatchId(stream_id, batch_number))

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", store.checkpoint(name)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
