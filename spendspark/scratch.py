"""Intermediate tables materialized in the cluster's shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from spendspark.filesystem import locate, temp_directory

MAX_BROADCAST_BYTES = 32 << 20

# Parquet options for multi-megabyte rows, which Spark would otherwise write and read hundreds at a time.
LARGE_ROW_WRITE_OPTIONS = {"parquet.block.row.count.limit": "2"}

_scope_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, as configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset. They fall back to a new temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = f"file:{tempfile.mkdtemp(prefix='spendspark-')}"
    fs, hadoop_path = locate(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _get_scratch_prefix(spark: SparkSession) -> str:
    return f"{_scope_folder.get() or get_scratch_root(spark)}/spendspark"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path in the shared scratch directory."""
    return f"{_get_scratch_prefix(spark)}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    Downstream steps can then reuse the result without recomputing it, and Spark chooses join strategies
    based on its actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_and_materialize(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job``, materialize its result and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        result_df = job()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def materialize_for_join(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize one side of a join, and broadcast it if its estimated size is at most ``max_bytes``.

    This lets a narrow lookup table be joined to wide rows without shuffling them. File size would be a poor
    estimate because IDs compress extremely well. Larger tables fall back to a shuffle join.
    """
    return broadcast_if_small(materialize(df), max_bytes)


def broadcast_if_small(
    materialized_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to an already materialized DataFrame if its size as JSON is at most ``max_bytes``."""
    size_bytes = materialized_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
        0
    ]
    return (
        broadcast(materialized_df)
        if (size_bytes or 0) <= max_bytes
        else materialized_df
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a dedicated temporary directory, and delete it on exit.

    Any data needed after the block must be written elsewhere before it exits.
    """
    with temp_directory(spark, _get_scratch_prefix(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)
