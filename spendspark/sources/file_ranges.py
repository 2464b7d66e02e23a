"""Read listed files as bytes: small files whole, and large files in separator-aligned byte ranges.

Tasks open mounted files directly. All other files go through Spark's built-in readers, and therefore
use the session's file systems and credentials.
"""

import codecs
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    raise_error,
    sequence,
    when,
)

from spendspark import filesystem, task_files
from spendspark.file_access import arrow_schema, flat_map_rows, concat_chunks_by_key
from spendspark.scratch import new_scratch_path
from spendspark.shipping import ship_package

# Target input size per task, which also limits how much is re-read when a task is retried.
_BYTES_PER_TASK = 128 << 20
_SEARCH_BYTES = 64 << 10

# Spark's readers skip file names that start with a dot or an underscore, and reject names containing a colon.
_UNREADABLE_NAME_PATTERN = re.compile(r"/(?:[._]|[^/]*:)[^/]*\Z")

DescribeFn = Callable[[bytes], dict]


class MountedFileReader:
    """Reads mounted files, scaling the number of tasks with ``total_bytes``."""

    def __init__(self, files: DataFrame, total_bytes: int):
        self._files = files
        self._tasks = max(
            files.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _BYTES_PER_TASK,
        )

    def whole(self) -> DataFrame:
        """Read each file in full into a binary ``content`` column."""

        def read_file(file: dict) -> Iterator[dict]:
            with task_files.open_for_read(file["path"]) as handle:
                yield file | {"content": handle.read()}

        return flat_map_rows(
            self._files.repartition(self._tasks),
            read_file,
            f"{self._files.schema.toDDL()}, content binary",
        )

    def ranges(
        self, range_size: int, separator: bytes, describe_fn: DescribeFn, schema: str
    ) -> DataFrame:
        """Split files into ranges of about ``range_size`` bytes and map each to ``schema`` with ``describe_fn``.

        ``piece`` is 0 for a file's first range and increases from there. Later ranges start with ``separator``.
        """

        def find_next_separator(handle: pa.NativeFile, start: int, limit: int) -> int:
            for offset in range(start, limit, _SEARCH_BYTES):
                if (
                    index := handle.read_at(
                        min(_SEARCH_BYTES, limit - offset), offset
                    ).find(separator)
                ) >= 0:
                    return offset + index
            return limit

        def read_range(file: dict) -> Iterator[dict]:
            limit = min(file["piece"] + range_size, file["length"])
            with task_files.open_for_read(file["path"]) as handle:
                start = (
                    find_next_separator(handle, file["piece"], limit)
                    if file["piece"]
                    else 0
                )
                if start < limit:
                    yield file | describe_fn(
                        handle.read_at(
                            find_next_separator(handle, limit, file["length"]) - start,
                            start,
                        )
                    )

        range_starts = self._files.withColumn(
            "piece", explode(sequence(lit(0), col("length") - 1, lit(range_size)))
        )
        return flat_map_rows(
            range_starts.repartition(self._tasks),
            read_range,
            f"{range_starts.schema.toDDL()}, {schema}",
        )


class SparkScanReader:
    """Like ``MountedFileReader``, for any file system. Files with names Spark cannot read are copied to scratch first."""

    def __init__(self, files: DataFrame):
        self._spark = files.sparkSession
        paths = files.select("path").toArrow()["path"].to_pylist()
        self._sources = [
            self._copy(path) if _UNREADABLE_NAME_PATTERN.search(path) else path
            for path in paths
        ]
        self._patterns = [
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", source) for source in self._sources
        ]
        sources = self._spark.createDataFrame(
            pa.table({"path": paths, "source": self._sources})
        )
        self._files = files.join(sources, "path")

    def whole(self) -> DataFrame:
        loaded = self._spark.read.load(self._patterns, "binaryFile").select(
            col("path").alias("source"), "content"
        )
        missing_file_error = raise_error(
            concat("path", lit(" was listed but could not be read"))
        )
        content = when(col("length") == 0, b"").otherwise(
            coalesce("content", missing_file_error)
        )
        return (
            self._files.join(loaded.hint("merge"), "source", "left")
            .withColumn("content", content)
            .drop("source")
        )

    def ranges(
        self, range_size: int, separator: bytes, describe_fn: DescribeFn, schema: str
    ) -> DataFrame:
        # The text reader strips the byte order mark and trailing separator, so read each file's ends to restore them.
        file_ends = {
            source: filesystem.read_head_and_tail(
                self._spark, source, len(codecs.BOM_UTF8)
            )
            for source in self._sources
        }
        broadcast_ends = self._spark.sparkContext.broadcast(file_ends)
        schema = f"source string, piece bigint, {schema}"
        output_schema = arrow_schema(schema)

        def split_into_ranges(
            source: str, start: int, length: int, chunks: Iterator[bytes]
        ) -> Iterator[tuple[int, bytes]]:
            (head, tail), buffer = broadcast_ends.value[source], bytearray()
            if not start:
                buffer += (head if head == codecs.BOM_UTF8 else b"") + next(
                    chunks
                ).removeprefix(separator)
                yield from [(length, separator)] * tail.endswith(separator)
            while True:
                if (end := buffer.find(separator, range_size)) > 0:
                    yield start, bytes(buffer[:end])
                    del buffer[:end]
                    start += end
                elif chunk := next(chunks, b""):
                    buffer += chunk
                else:
                    yield start, bytes(buffer)
                    return

        def regroup_into_ranges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (uri, start, length), keyed_chunks in groupby(
                concat_chunks_by_key(batches), itemgetter(0)
            ):
                for offset, content in split_into_ranges(
                    unquote(uri), start, length, map(itemgetter(1), keyed_chunks)
                ):
                    row = {"source": unquote(uri), "piece": offset} | describe_fn(
                        content
                    )
                    yield pa.RecordBatch.from_pylist([row], output_schema)

        ship_package(self._spark)
        split_columns = [
            f"_metadata.{name}"
            for name in ("file_path", "file_block_start", "file_size")
        ]
        records = self._spark.read.text(self._patterns, lineSep=separator.decode())
        records = records.select(
            *split_columns, concat(lit(separator), col("value").cast("binary"))
        )
        return (
            records.mapInArrow(regroup_into_ranges, schema)
            .join(self._files, "source")
            .drop("source")
        )

    def _copy(self, path: str) -> str:
        scratch_path = filesystem.qualify_path(
            self._spark, new_scratch_path(self._spark)
        )
        filesystem.copy(self._spark, path, scratch_path)
        return scratch_path


Reader = MountedFileReader | SparkScanReader
