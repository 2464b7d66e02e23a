"""Bulk listing and renaming of plain files. Paths must be qualified with ``filesystem.qualify_path``.

Mounted directories need no configuration, so tasks access them directly. Other file systems go through the
session's Hadoop client, which holds the configuration and credentials. PySpark exposes that client only on the
driver, so the driver handles every file name, as in Spark's own scans and commits, but never file contents.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendspark import task_files
from spendspark.filesystem import get_hadoop_class, locate, ensure_directory
from spendspark.scratch import materialize, new_scratch_path
from spendspark.shipping import ship_package
from spendspark.task_files import FileEntry, to_local_path

# Maximum number of concurrent calls from the driver to a remote file system.
DRIVER_THREADS = 16

_ROWS_PER_PAGE = 10_000
_BATCH_BYTES = 1 << 20


class MountedFiles:
    """File operations for a directory mounted at the same path on every node."""

    def listing(self, directory: str) -> Iterator[FileEntry]:
        """List a directory non-recursively. A missing directory yields no entries."""
        return task_files.listing(directory)

    def entry(self, path: str) -> FileEntry | None:
        """Return the metadata for ``path``, or None if it does not exist."""
        try:
            stat = os.stat(to_local_path(path))
        except FileNotFoundError:
            return None
        return FileEntry(
            path,
            os.path.isfile(to_local_path(path)),
            stat.st_mtime_ns // 10**6,
            stat.st_size,
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file within its file system, overwriting ``target`` and creating parent directories as needed."""
        os.makedirs(os.path.dirname(to_local_path(target)), exist_ok=True)
        os.replace(to_local_path(source), to_local_path(target))


@dataclass(frozen=True)
class HadoopFiles:
    """The ``MountedFiles`` interface for any Hadoop file system that the session can access."""

    spark: SparkSession

    def listing(self, directory: str) -> Iterator[FileEntry]:
        fs, hadoop_path = locate(self.spark, directory)
        for file_status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            path = f"{directory}/{file_status.getPath().getName()}"
            yield FileEntry(
                path,
                file_status.isFile(),
                file_status.getModificationTime(),
                file_status.getLen(),
            )

    def entry(self, path: str) -> FileEntry | None:
        fs, hadoop_path = locate(self.spark, path)
        if not fs.exists(hadoop_path):
            return None
        file_status = fs.getFileStatus(hadoop_path)
        return FileEntry(
            path,
            file_status.isFile(),
            file_status.getModificationTime(),
            file_status.getLen(),
        )

    def move(self, source: str, target: str) -> None:
        (fs, source_path), (_, target_path) = locate(self.spark, source), locate(
            self.spark, target
        )
        rename_enum = get_hadoop_class(self.spark, "Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        fs.mkdirs(target_path.getParent())
        get_hadoop_class(self.spark, "FileUtil").rename(
            fs, source_path, target_path, rename_options
        )


FileAccess = MountedFiles | HadoopFiles


def get_file_access(spark: SparkSession, path: str) -> FileAccess:
    """Return the ``FileAccess`` implementation for the file system of ``path``."""
    return MountedFiles() if to_local_path(path) else HadoopFiles(spark)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer a task's output rows into Arrow record batches, flushing at roughly ``_BATCH_BYTES``."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(
            len(value) if isinstance(value, str | bytes) else 8
            for value in row.values()
        )
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def concat_chunks_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bytes]]:
    """Yield ``(key, concatenated bytes)`` for each run of consecutive rows with the same key in a batch.

    The last column holds the byte chunks, and all other columns form the key.
    """
    for batch in filter(len, batches):
        *key_columns, chunks = batch.columns
        key_changed = np.logical_or.reduce(
            [pc.not_equal(column[1:], column[:-1]) for column in key_columns]
        )
        for start, end in pairwise([0, *np.flatnonzero(key_changed) + 1, len(batch)]):
            joined = pc.binary_join(
                pa.ListArray.from_arrays([start, end], chunks),
                pa.scalar(b"", chunks.type),
            )
            yield tuple(column[start].as_py() for column in key_columns), joined[
                0
            ].as_py()


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over each row on the executors. Intended for rows that represent files."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_record_batches(
            (
                result
                for batch in batches
                for row in batch.to_pylist()
                for result in func(row)
            ),
            output_schema,
        )

    return df.mapInArrow(map_batches, schema)


def flat_map_paths(
    df: DataFrame,
    root: str,
    func: Callable[[FileAccess, dict], Iterable[dict]],
    schema: str,
    sequential: bool = False,
) -> DataFrame:
    """Flat-map ``func`` over each row and materialize the result.

    ``func`` runs on the executors if ``root`` is mounted, and on the driver otherwise.
    With ``sequential``, the rows of a partition are processed one at a time, in order.
    """
    spark = df.sparkSession
    file_access = get_file_access(df.sparkSession, root)
    if isinstance(file_access, MountedFiles):
        return materialize(flat_map_rows(df, partial(func, file_access), schema))
    scratch_path = new_scratch_path(spark)
    row_iter = df.toLocalIterator()
    ensure_directory(spark, scratch_path)
    with ThreadPoolExecutor(DRIVER_THREADS) as pool:
        while page := list(islice(row_iter, _ROWS_PER_PAGE)):
            results = (map if sequential else pool.map)(
                lambda row: list(func(file_access, row.asDict())), page
            )
            result_table = pa.Table.from_pylist(
                list(chain.from_iterable(results)), arrow_schema(schema)
            )
            spark.createDataFrame(result_table).write.parquet(
                scratch_path, mode="append"
            )
    return spark.read.schema(schema).parquet(scratch_path)
