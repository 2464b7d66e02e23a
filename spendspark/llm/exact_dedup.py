"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

A text's *key* is its hash. The *directory* maps a key's leading bits to a *bucket*, and doubles in size
while any bucket has too many keys. The task that processes a bucket chains texts with the same key and
compares their bytes, so a hash collision never merges different texts.

Doubling cannot split duplicates of the same text. Buckets skewed by duplicates are salted into overflow *pages*
that are processed independently, and only one text per page and chain link is compared across pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from spendspark.llm.corpus import (
    restore_document_columns,
    pack_other_columns,
    select_texts,
)
from spendspark.scratch import materialize, new_scratch_path, scratch_scope

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots. Beyond that, buckets grow instead.
MAX_DEPTH = 20

_CHAIN_LINK_COLUMNS = ["key", "page", "link"]


def _hash_key(key_bits: int) -> Column:
    return shiftrightunsigned(xxhash64("text"), 64 - key_bits).alias("key")


def _build_directory(docs: DataFrame, bucket_keys: int, key_bits: int) -> DataFrame:
    """Map each ``slot`` to its ``bucket``, with the bucket's ``local_depth`` and number of ``pages``."""
    max_depth = min(MAX_DEPTH, key_bits)
    key_counts = select_texts(docs).groupBy(_hash_key(key_bits)).count()
    key_prefix = shiftright("key", key_bits - max_depth).alias("cell")
    histogram = materialize(
        key_counts.groupBy(key_prefix).agg(
            count("*").alias("keys"), F.sum("count").alias("rows")
        )
    )

    # Skip the smaller depths, at which even the average bucket would exceed its capacity.
    depth = min(
        max_depth,
        max(
            1, (histogram.agg(F.sum("keys")).first()[0] or 0) // bucket_keys
        ).bit_length()
        - 1,
    )
    slots = docs.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    slot = col("slot")
    is_overfull = col("keys") > bucket_keys
    while True:
        bucket = expr(
            f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)"
        )
        slot_counts = histogram.groupBy(
            shiftright("cell", max_depth - depth).alias("slot")
        ).sum("keys", "rows")
        totals = [
            F.sum(f"sum({name})").over(Window.partitionBy(bucket)).alias(name)
            for name in ("keys", "rows")
        ]
        directory = slots.join(slot_counts, "slot", "left").select(
            "slot", "local_depth", bucket.alias("bucket"), *totals
        )
        directory = materialize(directory.fillna(0))
        if depth == max_depth or directory.where(is_overfull).isEmpty():
            break
        split_depth = (col("local_depth") + is_overfull.cast("int")).alias(
            "local_depth"
        )
        slots = directory.select(
            explode(array(2 * slot, 2 * slot + 1)).alias("slot"), split_depth
        )
        depth = depth + 1

    pages = greatest(lit(1), floor(col("rows") / greatest("keys", lit(bucket_keys))))
    return directory.withColumns(
        {"pages": pages, "global_depth": lit(depth), "key_bits": lit(key_bits)}
    )


def _assign_chain_links(bucketed: DataFrame) -> DataFrame:
    """Assign each row a ``link`` in its key's collision chain. Only the link's ``head`` row stores the text."""
    page = pmod(xxhash64("doc_id"), "pages")
    partitioned = bucketed.withColumn("page", page).repartition("bucket", "page")
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("text")
    text_window = Window.partitionBy("bucket", "page", "key", "text")
    dedup_window = text_window.orderBy(desc("doc_id"), "was_null", to_json("others"))
    ranked = partitioned.withColumn("head", row_number().over(dedup_window) == 1)
    return ranked.select(
        "bucket",
        "key",
        "page",
        dense_rank().over(chain_window).alias("link"),
        (col("pages") > 1).alias("overflows"),
        "head",
        "doc_id",
        F.max("doc_id").over(text_window).alias("keep_id"),
        count("*").over(text_window).alias("group_size"),
        sha2("text", 256).alias("text_sha256"),
        when(col("head"), struct("text", "was_null", "others")).alias("stored"),
    )


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Compute ``keep_id`` and ``group_size`` across all pages for each chain link in an overflow page."""
    heads = entries.where("overflows AND head").select(
        *_CHAIN_LINK_COLUMNS, "stored.text", "keep_id", "group_size"
    )
    best = F.max(struct("keep_id", "page")).alias("best")
    group_size = F.sum("group_size").alias("group_size")
    # Materialize so the join does not reuse this shuffle; otherwise Spark cannot split a skewed text across tasks.
    text_totals = materialize(heads.groupBy("key", "text").agg(best, group_size))
    merged = heads.select(*_CHAIN_LINK_COLUMNS, "text").join(
        text_totals, ["key", "text"]
    )
    return merged.select(
        *_CHAIN_LINK_COLUMNS,
        "best.keep_id",
        "group_size",
        (col("page") == col("best.page")).alias("wins"),
    )


@dataclass(frozen=True)
class TextIndex:
    """Reader for the directory, buckets and overflow tables that ``build_index`` writes to ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read an index table by name."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def place(self, texts: DataFrame) -> DataFrame:
        """Add each row's hash ``key``, its ``bucket`` and that bucket's number of ``pages``."""
        directory = self.table("directory")
        depth, key_bits = directory.select("global_depth", "key_bits").first()
        keyed = texts.select("*", _hash_key(key_bits)).withColumn(
            "slot", shiftright("key", key_bits - depth)
        )
        return keyed.join(
            broadcast(directory.select("slot", "bucket", "pages")), "slot", "left"
        ).drop("slot")

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every indexed row."""
        return self._entries().select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def survivors(self) -> DataFrame:
        """Return the deduplicated rows, with the original ``text`` and the remaining columns in ``others``."""
        text = when(~col("stored.was_null"), col("stored.text")).alias("text")
        return self._entries().where("kept").select(text, "stored.others")

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Look up each document's text in the index, returning ``keep_id`` and ``group_size`` (0 if not found)."""
        indexed = (
            self._entries()
            .where("kept")
            .select("bucket", "key", "stored.text", "keep_id", "group_size")
        )
        joined = self.place(select_texts(docs)).join(
            indexed, ["bucket", "key", "text"], "left"
        )
        return joined.select("doc_id", "keep_id", "group_size").fillna(
            {"group_size": 0}
        )

    def _entries(self) -> DataFrame:
        entries = self.table("buckets")
        single_page = entries.where("NOT overflows").withColumn("wins", lit(True))
        multi_page = (
            entries.where("overflows")
            .drop("keep_id", "group_size")
            .join(self.table("overflow"), _CHAIN_LINK_COLUMNS)
        )
        return single_page.unionByName(multi_page).withColumn(
            "kept", col("head") & col("wins")
        )


def build_index(
    docs: DataFrame, folder: str, bucket_keys: int = 512, key_bits: int = 63
) -> TextIndex:
    """Index the documents in a new ``folder``, in buckets of at most ``bucket_keys`` distinct keys.

    Texts are compared byte for byte, with null treated as empty. In each duplicate group, the row with the
    largest id is kept. Null ids rank lowest and the other columns break ties, so exactly one row is kept even
    among identical rows. ``key_bits`` affects only the hash collision rate, never the result.
    """
    if bucket_keys < 1 or not 1 <= key_bits <= 63:
        raise ValueError("bucket_keys must be positive, and key_bits from 1 to 63")
    index = TextIndex(docs.sparkSession, folder)
    texts = select_texts(
        docs, col("text").isNull().alias("was_null"), pack_other_columns()
    )
    with scratch_scope(index.spark):
        _build_directory(docs, bucket_keys, key_bits).write.parquet(
            f"{folder}/directory"
        )
        _assign_chain_links(index.place(texts)).write.parquet(
            f"{folder}/buckets", compression="zstd"
        )
        _merge_overflow_pages(index.table("buckets")).write.parquet(
            f"{folder}/overflow"
        )
    return index


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by exact text, preserving all columns. See ``build_index`` for which row is kept."""
    return restore_document_columns(
        build_index(docs, new_scratch_path(docs.sparkSession)).survivors(), docs
    )
