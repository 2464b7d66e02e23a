"""Write sorted lines to complete files in a staging directory, then commit them by renaming.

On a mounted file system, tasks write the files directly. Spark's text writer creates a directory and a checksum file
per output file, may spawn a process to set each file's permissions, and commits files serially on the driver. For
small files, that overhead far exceeds the cost of the write. However, only Spark's writer has access to the session's
file systems and credentials, so it is used for all other destinations.

Input rows have the columns ``target`` (the URL-encoded file path) and ``text``. A file's lines must be contiguous
within one partition. Staged file rows have the columns ``target`` (decoded) and ``draft`` (the staged file's path).
"""

import os
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from spendspark.file_access import (
    DRIVER_THREADS,
    FileAccess,
    arrow_schema,
    get_file_access,
    to_record_batches,
    concat_chunks_by_key,
    flat_map_paths,
)
from spendspark.scratch import materialize, scratch_scope
from spendspark.shipping import ship_package
from spendspark.task_files import to_local_path

# Up to this many files, renaming on the driver is faster than running a Spark job.
SMALL_FILE_COUNT_THRESHOLD = 1000

_STAGED_FILES_SCHEMA = "target string, draft string"


def write_staged_files(lines: DataFrame, staging: str, line_end: str) -> DataFrame:
    """Stream each target's lines to a file under ``staging`` and return one row per staged file."""
    return (_stage_with_arrow if to_local_path(staging) else _stage_with_spark_writer)(
        lines, staging, line_end
    )


def commit_staged_files(staged_files: DataFrame, root: str) -> None:
    """Move each staged file to its ``target`` under ``root``, overwriting any existing file."""

    def commit_file(fs: FileAccess, staged_file: dict) -> list[dict]:
        staged_path = staged_file["draft"]
        target_path = f"{root}/{staged_file['target']}"
        try:
            fs.move(staged_path, target_path)
        except FileNotFoundError:
            # On a task retry, an earlier attempt may already have moved the file to its target.
            if not (fs.entry(staged_path.rpartition("/")[0]) and fs.entry(target_path)):
                raise
        return []

    spark = staged_files.sparkSession
    first_rows = staged_files.take(SMALL_FILE_COUNT_THRESHOLD + 1)
    if len(first_rows) <= SMALL_FILE_COUNT_THRESHOLD:
        with ThreadPoolExecutor(DRIVER_THREADS) as pool:
            list(
                pool.map(
                    lambda row: commit_file(get_file_access(spark, root), row.asDict()),
                    first_rows,
                )
            )
    else:
        with scratch_scope(spark):
            flat_map_paths(
                staged_files.repartition(spark.sparkContext.defaultParallelism),
                root,
                commit_file,
                "path string",
            )


def _stage_with_arrow(lines: DataFrame, staging: str, line_end: str) -> DataFrame:
    output_schema = arrow_schema(_STAGED_FILES_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        # Each task attempt writes to its own directory; only files from the attempt that Spark commits are returned.
        attempt_dir = f"{staging}/{uuid.uuid4().hex}"
        os.mkdir(to_local_path(attempt_dir))
        for file_index, ((target,), chunks) in enumerate(
            groupby(concat_chunks_by_key(batches), itemgetter(0))
        ):
            staged_path = f"{attempt_dir}/{file_index}"
            with open(to_local_path(staged_path), "wb") as stream:
                stream.writelines(map(itemgetter(1), chunks))
            yield {"target": unquote_plus(target), "draft": staged_path}

    ship_package(lines.sparkSession)
    encoded_lines = lines.select(
        "target", concat("text", lit(line_end)).cast("binary").alias("line")
    )
    return materialize(
        encoded_lines.mapInArrow(
            lambda batches: to_record_batches(write_partition(batches), output_schema),
            _STAGED_FILES_SCHEMA,
        )
    )


def _stage_with_spark_writer(
    lines: DataFrame, staging: str, line_end: str
) -> DataFrame:
    spark = lines.sparkSession
    fs = get_file_access(lines.sparkSession, staging)

    def find_staged_file(partition_dir: str) -> dict:
        (staged_path,) = (
            entry.path
            for entry in fs.listing(partition_dir)
            if entry.path.startswith(f"{partition_dir}/part-")
        )
        return {
            "target": unquote_plus(unquote(partition_dir.rpartition("/target=")[2])),
            "draft": staged_path,
        }

    writer = lines.write.partitionBy("target").option("maxRecordsPerFile", 0)
    writer.text(f"{staging}/files", compression="none", lineSep=line_end)
    partition_dirs = (
        entry.path for entry in fs.listing(f"{staging}/files") if not entry.is_file
    )
    with ThreadPoolExecutor(DRIVER_THREADS) as pool:
        return spark.createDataFrame(
            pa.Table.from_pylist(
                list(pool.map(find_staged_file, partition_dirs)),
                arrow_schema(_STAGED_FILES_SCHEMA),
            )
        )
