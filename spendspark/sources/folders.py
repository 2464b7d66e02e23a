"""List folders as DataFrames with one row per file, holding its ``path`` and ``length`` rather than its content.

Every reader takes an optional ``org_id``. If given, the folder belongs to that organisation; otherwise it has
one subfolder per organisation, named by its id. Unlike Spark's built-in file sources, these readers include
empty files and names that start with a dot or an underscore.

Files are not locked between listing and reading, and a truncated CSV file is usually still valid. ``quiet_seconds``
gives uploads time to finish, and loaders call ``find_files_changed_since_listing`` before trusting what they read.
"""

import math
import re
import time
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    min_by,
    regexp_replace,
    split,
    timestamp_millis,
    xxhash64,
)

from spendspark import filesystem
from spendspark.file_access import (
    FileAccess,
    arrow_schema,
    get_file_access,
    flat_map_paths,
)
from spendspark.task_files import FileEntry

# ``modified`` is in epoch milliseconds.
FILE_LISTING_SCHEMA = "org_id bigint, path string, modified bigint, length bigint"

# Depth of a dropped file below its organisation's folder: ``<provider>/<name>``.
DROP_FOLDER_DEPTH = 2

CHANGED_WHILE_READ = "changed_while_read"

ListingFn = Callable[[str], Iterator[FileEntry]]


def read_csv_files(spark: SparkSession, paths: Sequence[str], org_id: int) -> DataFrame:
    """List the given files with the same schema as ``read_drop_folder``. Raises if a file is missing."""
    entries = {
        (org_id, filesystem.qualify_path(spark, path), *filesystem.status(spark, path))
        for path in paths
    }
    return to_dropped_files(spark.createDataFrame(sorted(entries), FILE_LISTING_SCHEMA))


def read_drop_folder(
    spark: SparkSession, root: str, org_id: int | None = None, quiet_seconds: float = 0
) -> DataFrame:
    """List the files currently at ``<provider>/<name>``, like ``schemas.CSV_FILES``. A missing folder yields no rows.

    Files modified within the last ``quiet_seconds`` are excluded.
    """
    is_stable = col("modified") <= get_modified_cutoff(quiet_seconds)
    return to_dropped_files(
        _list_org_files(spark, root, org_id, DROP_FOLDER_DEPTH).where(is_stable)
    )


def get_modified_cutoff(quiet_seconds: float) -> float:
    """Return the latest ``modified`` value that is at least ``quiet_seconds`` old. With 0, even future values pass."""
    if quiet_seconds < 0:
        raise ValueError("quiet_seconds must not be negative")
    return 1000 * (time.time() - quiet_seconds) if quiet_seconds else math.inf


def is_file_unchanged(file_access: FileAccess, file: dict) -> bool:
    """Return whether a listed file still exists with the same modification time and length."""
    current = file_access.entry(file["path"])
    return current is not None and (current.modified, current.length) == (
        file["modified"],
        file["length"],
    )


def find_files_changed_since_listing(files: DataFrame, *key: str) -> DataFrame:
    """Return the ``key`` columns and a rejection ``reason`` for each file modified or deleted since it was listed.

    Call this only after everything read from the files is materialized. Tasks read a large file's ranges at different
    times, so the ranges may come from different versions. Rows with inline content are never reported as changed.
    """

    def emit_if_changed(file_access: FileAccess, file: dict) -> list[dict]:
        return [] if is_file_unchanged(file_access, file) else [file]

    changed_files = files.select(*key).limit(0)
    if "modified" in files.columns:
        listed_files = files.select(*key, "path", "modified", "length")
        # Prefer a remote path, because file access for remote files also handles mounted ones.
        if sample_path := listed_files.agg(
            min_by("path", col("path").startswith("file:"))
        ).first()[0]:
            changed_files = flat_map_paths(
                listed_files, sample_path, emit_if_changed, changed_files.schema.toDDL()
            )
    return changed_files.withColumn("reason", lit(CHANGED_WHILE_READ))


def read_file_store(
    spark: SparkSession, root: str, org_id: int | None = None
) -> DataFrame:
    """Recursively list all files in a file-based store, like ``schemas.STORE_FILES``."""
    org_folder_pattern = re.escape(filesystem.qualify_path(spark, root)) + (
        "/[^/]+" if org_id is None else ""
    )
    file_path = regexp_replace("path", rf"\A{org_folder_pattern}/", "").alias(
        "file_path"
    )
    return _list_org_files(spark, root, org_id, math.inf).select(
        "org_id", file_path, "path", "modified", "length"
    )


def to_dropped_files(entries: DataFrame) -> DataFrame:
    """Convert ``FILE_LISTING_SCHEMA`` rows to the columns of ``schemas.CSV_FILES``."""
    path_segments = split("path", "/")
    return entries.select(
        # A file re-uploaded under the same name gets a new id.
        xxhash64("path", timestamp_millis("modified"), "length").alias("file_id"),
        "org_id",
        element_at(path_segments, -2).alias("folder"),
        element_at(path_segments, -1).alias("file_name"),
        timestamp_millis("modified").alias("dropped_at"),
        lit(None).cast("string").alias("period_month"),
        "path",
        "modified",
        "length",
    )


def list_org_folders(listing_fn: ListingFn, root: str) -> Iterator[dict]:
    """Yield the ``org_id`` and ``path`` of each organisation's folder."""
    for entry in listing_fn(root):
        name = entry.path.rpartition("/")[2]
        if (
            not entry.is_file
            and re.fullmatch(r"-?[0-9]+", name)
            and -(2**63) <= int(name) < 2**63
        ):
            yield {"org_id": int(name), "path": entry.path}


def list_files_at_depth(
    listing_fn: ListingFn, folder: dict, depth: float
) -> Iterator[dict]:
    """Yield ``FILE_LISTING_SCHEMA`` rows for files exactly ``depth`` below ``folder``, or at any depth if it is infinite."""
    for entry in listing_fn(folder["path"]):
        if entry.is_file and depth in (1, math.inf):
            yield folder | {
                "path": entry.path,
                "modified": entry.modified,
                "length": entry.length,
            }
        elif not entry.is_file and depth > 1:
            yield from list_files_at_depth(
                listing_fn, folder | {"path": entry.path}, depth - 1
            )


def _list_org_files(
    spark: SparkSession, root: str, org_id: int | None, depth: float
) -> DataFrame:
    def list_folder(file_access: FileAccess, folder: dict) -> Iterator[dict]:
        return list_files_at_depth(file_access.listing, folder, depth)

    root = filesystem.qualify_path(spark, root)
    org_folders = (
        list_org_folders(get_file_access(spark, root).listing, root)
        if org_id is None
        else [{"org_id": org_id, "path": root}]
    )
    folders_df = spark.createDataFrame(
        pa.Table.from_pylist(
            list(org_folders), arrow_schema("org_id bigint, path string")
        )
    )
    return flat_map_paths(
        folders_df.repartition(spark.sparkContext.defaultParallelism),
        root,
        list_folder,
        FILE_LISTING_SCHEMA,
    )
