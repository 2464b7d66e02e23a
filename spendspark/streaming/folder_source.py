"""Streaming source for new and modified files in a drop folder.

Spark's file source processes each path once, so it would miss a correction that reuses a file name. This source's
offset summarises the folder listing instead. Organisations are hashed into shards, and for each shard the offset stores
the latest modification time and a digest of all paths, times and lengths, so its size is independent of the file count.
While the offset is unchanged no batch runs, and a trigger costs only the listing.

In a batch, tasks list the shards. If a shard's files up to the start offset's timestamp still match its digest, only
newer files are emitted. Otherwise a file was replaced, deleted or moved in with an old timestamp, and the whole
shard is emitted. Delivery is therefore at-least-once, and the store's log identifies files already seen.
"""

import hashlib
import time
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from spendspark import filesystem, task_files
from spendspark.shipping import register_source
from spendspark.sources.folders import (
    DROP_FOLDER_DEPTH,
    FILE_LISTING_SCHEMA,
    to_dropped_files,
    list_files_at_depth,
    list_org_folders,
    get_modified_cutoff,
)

NUM_SHARDS = 256

_SHARDS_PER_TASK = 32


def stream_drop_folder(
    spark: SparkSession,
    root: str,
    shares: int = NUM_SHARDS,
    wake_seconds: int = 0,
    quiet_seconds: float = 0,
) -> DataFrame:
    """Streaming version of ``sources.folders.read_drop_folder``. The folder must be accessible to ``task_files``.

    ``shares`` is the number of shards. With ``wake_seconds``, an unchanged folder also triggers an empty heartbeat
    batch at startup and whenever the clock passes a multiple of that interval. A file is included in the offset only
    after being unmodified for ``quiet_seconds``, so reaching that age is enough to trigger its batch.
    """
    root = task_files.require_task_accessible(filesystem.qualify_path(spark, root))
    register_source(spark, DropFolderSource)
    reader = spark.readStream.format(DropFolderSource.name()).options(
        root=root, shares=shares
    )
    return to_dropped_files(
        reader.options(wake_seconds=wake_seconds, quiet_seconds=quiet_seconds).load()
    )


def _stable_hash(*values: object) -> int:
    return int.from_bytes(
        hashlib.blake2b(repr(values).encode(), digest_size=16).digest()
    )


def _summarize_files(files: Iterable[dict]) -> dict:
    max_modified = digest = 0
    for file in files:
        max_modified = max(max_modified, file["modified"])
        digest = digest ^ _stable_hash(file["path"], file["modified"], file["length"])
    return {"newest": max_modified, "digest": f"{digest:x}"}


class DropFolderReader(DataSourceStreamReader):
    """Stream reader whose offsets map each shard number to a summary of its files, and ``woken`` to the last heartbeat."""

    def __init__(
        self, root: str, shares: int, wake_seconds: int = 0, quiet_seconds: float = 0
    ):
        self._root = root
        self._shares = shares
        self._wake_seconds = wake_seconds
        self._run = uuid.uuid4().hex
        self._quiet_seconds = quiet_seconds

    def initialOffset(self) -> dict:
        return {str(shard): _summarize_files([]) for shard in range(self._shares)}

    def latestOffset(self) -> dict:
        cutoff = get_modified_cutoff(self._quiet_seconds)
        offset = {
            str(shard): _summarize_files(self._files(folders, cutoff))
            for shard, folders in enumerate(self._folders())
        }
        if self._wake_seconds:
            offset["woken"] = {
                "run": self._run,
                "period": int(time.time() // self._wake_seconds),
            }
        return offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # List unchanged shards too, so that a batch replayed after a restart picks up all available files.
        cutoff = get_modified_cutoff(self._quiet_seconds)
        shard_states = [
            (shard, start.get(str(shard), _summarize_files([])), cutoff)
            for shard in range(self._shares)
        ]
        return [
            InputPartition(shard_states[i : i + _SHARDS_PER_TASK])
            for i in range(0, len(shard_states), _SHARDS_PER_TASK)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        folders_by_shard = self._folders()
        for shard, start_summary, cutoff in partition.value:
            files = list(self._files(folders_by_shard[shard], cutoff))
            if (
                _summarize_files(
                    file
                    for file in files
                    if file["modified"] <= start_summary["newest"]
                )
                == start_summary
            ):
                files = [
                    file for file in files if file["modified"] > start_summary["newest"]
                ]
            yield from (
                (file["org_id"], file["path"], file["modified"], file["length"])
                for file in files
            )

    def _folders(self) -> list[list[dict]]:
        folders_by_shard = [[] for _ in range(self._shares)]
        for folder in list_org_folders(task_files.listing, self._root):
            folders_by_shard[_stable_hash(folder["org_id"]) % self._shares].append(
                folder
            )
        return folders_by_shard

    def _files(self, folders: list[dict], cutoff: float) -> Iterator[dict]:
        files = (
            file
            for folder in folders
            for file in list_files_at_depth(
                task_files.listing, folder, DROP_FOLDER_DEPTH
            )
        )
        return (file for file in files if file["modified"] <= cutoff)


class DropFolderSource(DataSource):
    """Python data source that exposes ``DropFolderReader`` to Spark."""

    @classmethod
    def name(cls) -> str:
        return "spendspark_drop_folder"

    def schema(self) -> str:
        return FILE_LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DropFolderReader:
        timing_options = int(self.options["wake_seconds"]), float(
            self.options["quiet_seconds"]
        )
        return DropFolderReader(
            self.options["root"], int(self.options["shares"]), *timing_options
        )
