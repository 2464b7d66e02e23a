"""Shuffle records that are too numerous to represent as one Spark row each.

A task serializes its records for each bucket into one compressed shuffle block (the ``parcel`` column), and the
reducer receives the whole bucket as one NumPy array. Callers must choose buckets so that each stays small.

The number of buckets grows with the corpus, which would shrink blocks to a single record each. A task therefore
writes at most ``fan_out`` blocks at a time. With more buckets, each block covers a range of buckets, and
intermediate relay tasks merge those blocks and repartition their records.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from spendspark.llm.corpus import Batches, Columns, map_batches

SHUFFLE_BLOCK_SCHEMA = "bucket long, parcel binary"

# A relay task flushes its buffer once it reaches this size.
_RELAY_BYTES = 32 << 20

_SLOTS_PER_TASK = 16

BucketReducer = Callable[[int, np.ndarray], Columns]


@dataclass(frozen=True)
class Exchange:
    """Shuffle records of a single structured ``dtype``.

    ``by_column`` transposes bytes before compression: the first byte of every record, then the second, and so on.
    This suits numeric data, whose high bytes repeat, but not text.
    """

    dtype: np.dtype
    by_column: bool = True
    fan_out: int = 1 << 10

    def parcels(
        self, records: np.ndarray, buckets: np.ndarray, n_buckets: int
    ) -> Columns:
        """Serialize records into ``SHUFFLE_BLOCK_SCHEMA`` columns for the first shuffle stage."""
        return self._hop(records, buckets, self._first_stride(n_buckets))

    def map_buckets(
        self,
        blocks_df: DataFrame,
        n_buckets: int,
        reducer: BucketReducer,
        schema: str,
        max_records: float = np.inf,
        overflow_reducer: BucketReducer | None = None,
    ) -> DataFrame:
        """Apply ``reducer`` to each bucket's id and records. Record order is not guaranteed.

        A bucket with blocks remaining after ``max_records`` is never fully loaded into memory. It is passed to
        ``overflow_reducer`` instead, in chunks of about that size.
        """

        def forward_records(
            stride: int, _relay_id: int, received: np.ndarray
        ) -> Columns:
            return self._hop(
                np.ascontiguousarray(received["record"]), received["bucket"], stride
            )

        stride = self._first_stride(n_buckets)
        while stride > 1:
            # Choose the relay within a range by source partition id, so that task retries are deterministic.
            relay_df = blocks_df.withColumn(
                "bucket", col("bucket") + spark_partition_id() % stride
            )
            stride //= self.fan_out
            blocks_df = self._addressed()._deliver(
                relay_df,
                n_buckets,
                partial(forward_records, stride),
                SHUFFLE_BLOCK_SCHEMA,
                _RELAY_BYTES,
            )
        return self._deliver(
            blocks_df,
            n_buckets,
            reducer,
            schema,
            max_records * self.dtype.itemsize,
            overflow_reducer,
        )

    def _first_stride(self, n_buckets: int) -> int:
        """Return the number of buckets that each first-stage block covers."""
        stride = 1
        while stride * self.fan_out < n_buckets:
            stride *= self.fan_out
        return stride

    def _addressed(self) -> "Exchange":
        return replace(
            self, dtype=np.dtype([("bucket", "<i8"), ("record", self.dtype)])
        )

    def _hop(self, records: np.ndarray, buckets: np.ndarray, stride: int) -> Columns:
        if stride == 1:
            return self._packed(records, buckets)
        relay_exchange = self._addressed()
        return relay_exchange._packed(
            make_structured_array(relay_exchange.dtype, bucket=buckets, record=records),
            buckets - buckets % stride,
        )

    def _packed(self, records: np.ndarray, buckets: np.ndarray) -> Columns:
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        buckets = buckets[order].astype(np.int64)
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        record_bytes = records.view(np.uint8).reshape(len(records), self.dtype.itemsize)
        compressor = zstandard.ZstdCompressor(level=1 if self.by_column else 3)
        groups = (
            record_bytes.take(indices, axis=0)
            for indices in np.split(order, starts)[1:]
        )
        blocks = [
            compressor.compress(group.tobytes("F" if self.by_column else "C"))
            for group in groups
        ]
        return {"bucket": buckets[starts], "parcel": blocks}

    def _deliver(
        self,
        blocks_df: DataFrame,
        n_buckets: int,
        reducer: BucketReducer,
        schema: str,
        chunk_bytes: float,
        overflow_reducer: BucketReducer | None = None,
    ) -> DataFrame:
        """Shuffle the blocks and call ``reducer`` on each bucket's records, about ``chunk_bytes`` at a time.

        Buckets that span several chunks use ``overflow_reducer``, if given. Buckets are assigned to tasks
        round-robin, because hash partitioning would give some tasks several times their share.
        """

        def reduce_partition(batches: Batches) -> Iterator[Columns]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["bucket"].to_pylist(), batch["parcel"])
            )
            for bucket, bucket_rows in groupby(rows, itemgetter(0)):
                buffer, active_reducer = bytearray(), reducer
                for _, block in bucket_rows:
                    if len(buffer) >= chunk_bytes:
                        active_reducer = overflow_reducer or reducer
                        yield active_reducer(bucket, np.frombuffer(buffer, self.dtype))
                        buffer = bytearray()
                    buffer += self._unpacked(block.as_py())
                yield active_reducer(bucket, np.frombuffer(buffer, self.dtype))

        n_tasks = min(
            n_buckets,
            int(blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        partitioned_df = blocks_df.repartitionById(
            n_tasks, (col("bucket") % n_tasks).cast("int")
        )
        return map_batches(
            partitioned_df.sortWithinPartitions("bucket"), reduce_partition, schema
        )

    def _unpacked(self, block: bytes) -> bytes:
        decompressed = zstandard.decompress(block)
        if not self.by_column:
            return decompressed
        return (
            np.frombuffer(decompressed, np.uint8)
            .reshape(self.dtype.itemsize, -1)
            .tobytes("F")
        )


def repartition_by_load(
    df: DataFrame, key: str, keys_df: DataFrame, load_expr: Column
) -> DataFrame:
    """Repartition ``df`` by ``key`` into tasks of similar load, avoiding the skew of plain hash partitioning.

    ``keys_df`` has the same keys and is cheap to scan; ``load_expr`` is a positive aggregate over it. Keys are hashed
    into a few slots per shuffle partition, and only the slot totals are collected to the driver. Slots are then
    assigned greedily, heaviest first, to the least loaded task.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slot = pmod(xxhash64(key), _SLOTS_PER_TASK * n_partitions).alias("slot")
    slot_loads = dict(sorted(keys_df.groupBy(slot).agg(load_expr).collect()))
    n_tasks = (
        min(n_partitions, int(sum(slot_loads.values()) / max(slot_loads.values())))
        if slot_loads
        else 1
    )
    task_heap = [(0, task) for task in range(n_tasks)]
    task_by_slot = {}
    for slot_id in sorted(slot_loads, key=slot_loads.get, reverse=True):
        task_load, task_by_slot[slot_id] = task_heap[0]
        heapq.heapreplace(
            task_heap, (task_load + slot_loads[slot_id], task_by_slot[slot_id])
        )
    assignments = pa.table(
        {
            "slot": pa.array(list(task_by_slot), pa.int64()),
            "task": pa.array(list(task_by_slot.values()), pa.int32()),
        }
    )
    assigned_df = df.select(struct("*").alias("row"), slot).join(
        broadcast(spark.createDataFrame(assignments)), "slot"
    )
    return assigned_df.repartitionById(n_tasks, "task").select("row.*")


def make_structured_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, filling any others with zeros."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ values >> np.uint64(31)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start
