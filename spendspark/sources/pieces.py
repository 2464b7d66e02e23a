"""Split files of any size into text chunks that Spark functions can parse independently.

Spark cannot split a CSV or JSON file, because a quoted separator is not a record boundary and a task that
starts mid-file does not know the quote state. Each byte range is therefore scanned speculatively for both states,
and a running quote count selects the correct result (``reading``). That gives the range's split point (``cut``),
its first unquoted separator. Bytes before it are appended to the chunk they continue, which may span many ranges.

Each file is read once. A task holds one chunk at a time: about ``PIECE_BYTES`` plus the rest of its last value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    when,
    zeroifnull,
)

from spendspark.operators.grouping import union_all
from spendspark.scratch import LARGE_ROW_WRITE_OPTIONS, materialize
from spendspark.sources.file_ranges import MountedFileReader, Reader, SparkScanReader

PIECE_BYTES = 4 << 20

CHUNK_KEY = ["path", "piece"]


def read_chunks(files: DataFrame, split_fn: Callable[[Reader], DataFrame]) -> DataFrame:
    """Return one row per file chunk, with its ``content``, a ``piece`` number increasing from 0, and ``is_last``.

    ``split_fn`` splits large files into chunks. Small files and rows without a ``path`` form a single chunk.
    """
    single_chunk_columns = {"piece": lit(0).cast("bigint"), "is_last": lit(True)}
    if "path" not in files.columns:
        return files.withColumns(single_chunk_columns)
    is_large = col("length") > PIECE_BYTES
    is_mounted = col("path").startswith("file:")
    has_content = "content" in files.columns
    listed_files = files.drop("content")
    preloaded = (
        files.where(~is_large)
        if has_content
        else listed_files.withColumn("content", lit(b"")).limit(0)
    )
    chunk_dfs = [preloaded.withColumns(single_chunk_columns)]
    for large, mounted, total_bytes in (
        listed_files.groupBy(is_large, is_mounted).agg(F.sum("length")).collect()
    ):
        if large or not has_content:
            file_group = listed_files.where(
                (is_large == large) & (is_mounted == mounted)
            )
            reader = (
                MountedFileReader(file_group, total_bytes)
                if mounted
                else SparkScanReader(file_group)
            )
            chunk_dfs.append(
                split_fn(reader)
                if large
                else reader.whole().withColumns(single_chunk_columns)
            )
    return union_all(chunk_dfs).withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def read_line_chunks(files: DataFrame) -> DataFrame:
    """Run ``read_chunks`` on line boundaries. Every chunk after the first starts with the preceding newline."""
    return read_chunks(
        files,
        lambda reader: reader.ranges(
            PIECE_BYTES, b"\n", lambda content: {"content": content}, "content binary"
        ),
    ).drop("is_last")


def file_window() -> WindowSpec:
    """Return a window over one file's range metadata, which is about 250,000 narrow rows per terabyte."""
    return Window.partitionBy("path")


def preceding_ranges_window() -> WindowSpec:
    """Return a window over the ranges that precede the current one in the same file."""
    return file_window().orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)


def resolve_range_quoting(
    reader: Reader,
    separator: bytes,
    scan_fn: Callable[[bytes], tuple[int, list[dict]]],
    *extra_fields: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``content`` of each range, and a narrow DataFrame of the scan result for its actual quote state.

    ``scan_fn`` returns a range's quote count and two scan results, for starting outside and inside quotes.
    Each result has the split offset ``cut`` (if any), an ``is_damaged`` flag, and ``extra_fields``. A file that ends
    inside quotes is also marked corrupt. A file's first range has a ``cut`` of -1, before the first byte.
    """

    def describe_range(content: bytes) -> dict:
        return dict(
            zip(
                ("content", "quotes", "readings"),
                (content, *scan_fn(content)),
                strict=True,
            )
        )

    scan_fields = ", ".join(["cut: int", "is_damaged: boolean", *extra_fields])
    schema = f"content binary, quotes bigint, readings array<struct<{scan_fields}>>"
    ranges = materialize(
        reader.ranges(PIECE_BYTES, separator, describe_range, schema),
        LARGE_ROW_WRITE_OPTIONS,
    )
    quote_parity = (
        zeroifnull(F.sum("quotes").over(preceding_ranges_window())) % 2
    ).cast("int")
    resolved = ranges.withColumn("reading", get("readings", quote_parity)).select(
        "*", "reading.*"
    )
    resolved = resolved.withColumn(
        "cut", when(col("piece") == 0, -1).otherwise(col("cut"))
    )
    resolved = mark_corrupt_files(
        resolved, F.sum("quotes").over(file_window()) % 2 == 1
    )
    return ranges.select(*CHUNK_KEY, "content"), resolved.drop(
        "content", "quotes", "readings", "reading"
    )


def mark_corrupt_files(scan_results: DataFrame, condition: Column) -> DataFrame:
    """Set ``is_damaged`` on all of a file's ranges if any of them is already flagged or meets ``condition``."""
    marked = scan_results.withColumn(
        "is_damaged", col("is_damaged") | coalesce(condition, lit(False))
    )
    return marked.withColumn("is_damaged", bool_or("is_damaged").over(file_window()))


def realign_ranges(contents: DataFrame, scan_results: DataFrame) -> DataFrame:
    """Return the ``scan_results`` that have a split point, with the ``content`` up to the next, excluding both separators.

    Corruption can hide all later split points, so a corrupt file is not reassembled: it yields one chunk with null content.
    """
    split_offset = col("cut")
    content = col("content")
    is_valid = ~col("is_damaged")
    chunk_start = F.max(when(split_offset.isNotNull(), col("piece")))
    position_columns = {
        "continues": chunk_start.over(preceding_ranges_window()),
        "is_last": col("piece") == chunk_start.over(file_window()),
    }
    # Force a sort-merge join: ranges compress so well that Spark may underestimate their size and broadcast them.
    ranges = contents.hint("merge").join(
        scan_results.where(is_valid | (split_offset < 0)).withColumns(position_columns),
        CHUNK_KEY,
    )
    head = content.substr(lit(1), coalesce(split_offset, length(content))).alias("head")
    heads_by_chunk = (
        ranges.where("piece > 0")
        .select("path", "continues", "piece", head)
        .groupBy("path", "continues")
    )
    continuations = heads_by_chunk.agg(
        expr("listagg(head) WITHIN GROUP (ORDER BY piece)")
    ).toDF(*CHUNK_KEY, "rest")
    chunk_content = when(
        is_valid,
        concat(
            content.substr(split_offset + 2, length(content)),
            coalesce("rest", lit(b"")),
        ),
    )
    chunks = ranges.where(split_offset.isNotNull()).join(
        continuations.hint("merge"), CHUNK_KEY, "left"
    )
    return chunks.withColumn("content", chunk_content).drop(
        "cut", "is_damaged", "continues", "rest"
    )
