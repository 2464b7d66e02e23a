"""Poll a drop folder on any file system the session supports, using the session's configuration and credentials.

A Python streaming source cannot access those, so the stream only triggers micro-batches, and each batch lists the
folder through Hadoop. As in ``folder_source``, changes are detected from a summary of each shard of organisations.
The summaries are stored in the stream's checkpoint, so an unchanged folder needs only a listing and no store reads.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, col, pmod, when, xxhash64

from spendspark.file_access import arrow_schema
from spendspark.scratch import materialize
from spendspark.sinks.editions import get_current_version, write_next_version
from spendspark.sources.folders import read_drop_folder
from spendspark.streaming.folder_source import NUM_SHARDS

_SHARD_SUMMARY_SCHEMA = "share bigint, newest bigint, digest bigint"


def create_tick_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one micro-batch per trigger."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


@contextmanager
def poll_changed_files(
    spark: SparkSession,
    root: str,
    state_folder: str,
    shares: int = NUM_SHARDS,
    quiet_seconds: float = 0,
) -> Iterator[DataFrame]:
    """Yield the files from ``read_drop_folder`` that were added or changed since the last successful ``with`` block.

    If a file was replaced, deleted or moved in with an old modification time, all files in its shard are yielded
    again. The driver collects and broadcasts one row per shard.
    """
    state = get_current_version(spark, state_folder)
    files_df = materialize(read_drop_folder(spark, root, quiet_seconds=quiet_seconds))
    previous_summaries = state.note.get("shares", [])
    summary_schema = arrow_schema(_SHARD_SUMMARY_SCHEMA)
    previous_df = broadcast(
        spark.createDataFrame(pa.Table.from_pylist(previous_summaries, summary_schema))
    )
    joined_df = files_df.withColumn("share", pmod(xxhash64("org_id"), shares)).join(
        previous_df, "share", "left"
    )
    is_old = col("modified") <= col("newest")
    summaries = joined_df.groupBy("share").agg(
        F.max("modified").alias("newest"),
        bit_xor("file_id").alias("digest"),
        (bit_xor(when(is_old, col("file_id"))) == F.max("digest")).alias("is_intact"),
    )
    summaries = summaries.toArrow().sort_by("share")
    intact_shards = summaries.filter(summaries["is_intact"])["share"].to_pylist()
    yield joined_df.where(~(col("share").isin(intact_shards) & is_old)).select(
        *files_df.columns
    )
    current_summaries = summaries.select(summary_schema.names).to_pylist()
    if current_summaries != previous_summaries:
        with write_next_version(spark, state) as next_state:
            next_state.note.update(shares=current_summaries)
