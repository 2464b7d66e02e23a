"""Helpers for normalizing documents to an id and text and processing them in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendspark.functions.text import null_to_empty
from spendspark.shipping import ship_package

# Bytes of text a task processes at a time. Its temporary arrays are a few dozen times larger.
SLICE_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, object]


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any ``extra_columns``."""
    return docs.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text"), *extra_columns
    )


def pack_other_columns() -> Column:
    """Pack all columns except ``text`` into an ``others`` struct to avoid name collisions with internal columns."""
    return struct("*").dropFields("text").alias("others")


def restore_document_columns(
    df: DataFrame, reference_df: DataFrame, recount: bool = False
) -> DataFrame:
    """Unpack ``text`` and ``others`` into the columns of ``reference_df``.

    With ``recount``, recompute ``n_chars`` if it is an int or bigint column.
    """
    columns = {
        name: col("text") if name == "text" else col("others")[name]
        for name in reference_df.columns
    }
    if recount and dict(reference_df.dtypes).get("n_chars") in ("int", "bigint"):
        columns["n_chars"] = length("text").cast(
            reference_df.schema["n_chars"].dataType
        )
    return df.select(*(column.alias(name) for name, column in columns.items()))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of column name to list, NumPy array or Arrow array."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [to_arrow(columns[field.name], field.type) for field in arrow_schema],
                schema=arrow_schema,
            )
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the documents in slices of about ``size`` bytes of text."""
    return map_batches(
        docs, lambda batches: map(func, slice_batches(batches, size=size)), schema
    )


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about ``size`` bytes in ``column``. Oversized values are not split."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch[column]).to_numpy())
        slice_starts = np.flatnonzero(np.diff(end_offsets // size, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``data`` as a zero-copy binary array with one value per pair of consecutive element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
