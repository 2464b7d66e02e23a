"""Candidate generation for the Jaccard join: regions around pivot documents that cover every similar pair.

Unrelated texts are all at distance 1 from each other and from every pivot, so the triangle inequality
cannot prune anything at the top level. Regions are defined by prefix filtering instead
(Chaudhuri et al., 2006). With all shingles in a global order, rarest first, two similar documents share a
shingle that is not among the last ``needed - 1`` of either, where ``needed`` is the minimum overlap the
document must have with any match. Each shingle's pivot is the minimum id of the documents that contain it, and
a document is assigned to the regions of the pivots of its prefix shingles. A document whose prefix shingles
are all unique to it is assigned to none.

No task holds the full posting list of a frequent shingle. The most common shingles are broadcast, and any bucket
that is still skewed is emitted as plain rows, which Spark aggregates and joins on a salted key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    pmod,
    xxhash64,
)

from spendspark.llm.corpus import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    map_slices,
    slice_batches,
)
from spendspark.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    Exchange,
    make_structured_array,
    run_start_mask,
    splitmix64_mix,
)
from spendspark.llm.shingles import compute_shingle_sets
from spendspark.operators.grouping import NUM_SALTS
from spendspark.scratch import materialize

# Broadcast up to this many of the most frequent shingles, so that no task has to collect their posting lists.
MAX_COMMON_SHINGLES = 1 << 19

_COMMON_SHINGLE_MIN_COUNT = 4
_POSTINGS_PER_BUCKET = 1 << 20
_SKEWED_BUCKET_POSTINGS = 3 << 20

_DOC_FIELDS = [("doc_id", "<i8"), ("needed", "<i4")]

# Within a bucket, a rare shingle is identified by 32 bits of its hash. A collision only adds a candidate.
_POSTINGS_EXCHANGE = Exchange(
    np.dtype([*_DOC_FIELDS, ("shingle", "<u4"), ("is_common", "?")])
)
_PIVOT_COUNTS_EXCHANGE = Exchange(
    np.dtype([*_DOC_FIELDS, ("rank", "<i8"), ("pivot", "<i8"), ("count", "<i4")])
)

# Each row is a shuffle block of pivot counts or a posting from a skewed bucket (with rank and pivot for common shingles).
_BUCKET_RESULT_SCHEMA = f"{SHUFFLE_BLOCK_SCHEMA}, doc_id long, needed int, shingle long, rank long, pivot long"

# Rank offset that sorts common shingles after all others.
_COMMON_RANK = 1 << 48


def _flatten_shingles(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of every shingle in the batch, its document's id and that document's shingle count."""
    shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    return (
        np.concatenate(shingle_sets).view(np.int64),
        np.repeat(batch["doc_id"].to_numpy(), set_sizes),
        np.repeat(set_sizes, set_sizes),
    )


def _find_common_shingles(
    texts: DataFrame, shingle_words: int
) -> dict[str, np.ndarray]:
    """Return the shingles that are frequent within a single slice, sorted, each with its ``rank`` and ``pivot``.

    Any fixed shingle order gives the same join result, so approximate counts are sufficient.
    """

    def count_frequent_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, doc_ids, _ = _flatten_shingles(batch, shingle_words)
        encoded = pa.array(shingles).dictionary_encode()
        codes = encoded.indices.to_numpy()
        pivots = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(pivots, codes, doc_ids)
        doc_freqs = np.bincount(codes)
        frequent_codes = np.flatnonzero(doc_freqs >= _COMMON_SHINGLE_MIN_COUNT)
        return {
            "shingle": encoded.dictionary.take(frequent_codes),
            "holders": doc_freqs[frequent_codes],
            "pivot": pivots[frequent_codes],
        }

    by_shingle = map_slices(
        texts, count_frequent_shingles, "shingle long, holders long, pivot long"
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        (F.sum("holders") + _COMMON_RANK).alias("rank"), F.min("pivot").alias("pivot")
    )
    common_shingles = (
        shingle_stats.orderBy(desc("rank"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
        .toArrow()
        .sort_by("shingle")
    )
    return {
        name: common_shingles[name].to_numpy() for name in common_shingles.column_names
    }


def _emit_postings(
    batch: pa.RecordBatch,
    shingle_words: int,
    percent: int,
    common_hashes: pa.Array,
    n_buckets: int,
) -> Columns:
    """Emit shuffle blocks of postings, bucketing rare shingles by shingle hash and common ones by document id."""
    shingles, doc_ids, set_sizes = _flatten_shingles(batch, shingle_words)
    common_indices = pc.index_in(shingles, common_hashes).fill_null(-1).to_numpy()
    is_common = common_indices >= 0
    shingle_keys = np.where(is_common, common_indices, shingles)
    min_overlap = -(-percent * set_sizes // 100)
    buckets = np.where(
        is_common, splitmix64_mix(doc_ids), shingles.view(np.uint64) >> np.uint64(32)
    ) % np.uint64(n_buckets)
    postings = make_structured_array(
        _POSTINGS_EXCHANGE.dtype,
        doc_id=doc_ids,
        needed=min_overlap,
        shingle=shingle_keys,
        is_common=is_common,
    )
    return _POSTINGS_EXCHANGE.parcels(postings, buckets, n_buckets)


def _sum_pivot_counts(shares: np.ndarray) -> np.ndarray:
    """Sum the shared-shingle counts by document, rank and pivot, and sort by those keys."""
    group_cols = ("doc_id", "needed", "rank", "pivot")
    totals = pa.table({name: shares[name] for name in shares.dtype.names}).group_by(
        group_cols, use_threads=False
    )
    totals = totals.aggregate([("count", "sum")]).sort_by(
        [(name, "ascending") for name in group_cols]
    )
    return make_structured_array(
        shares.dtype,
        count=totals["count_sum"].to_numpy(),
        **{name: totals[name] for name in group_cols},
    )


def _shares(postings: np.ndarray, common_shingles: dict[str, np.ndarray]) -> np.ndarray:
    """Count the shingles in a bucket that each document shares with other documents, by rank and pivot."""
    encoded = pa.array(
        postings["shingle"].astype(np.int64) << 1 | postings["is_common"]
    ).dictionary_encode()
    codes, (shingle_keys, is_common) = encoded.indices.to_numpy(), np.divmod(
        encoded.dictionary.to_numpy(), 2
    )
    ranks = np.bincount(codes)
    pivots = np.full(len(shingle_keys), np.iinfo(np.int64).max)
    np.minimum.at(pivots, codes, np.ascontiguousarray(postings["doc_id"]))
    common_codes = np.flatnonzero(is_common)
    ranks[common_codes], pivots[common_codes] = (
        common_shingles["rank"][shingle_keys[common_codes]],
        common_shingles["pivot"][shingle_keys[common_codes]],
    )
    shared_indices = np.flatnonzero(ranks[codes] > 1)
    doc_fields = {name: postings[name][shared_indices] for name in ("doc_id", "needed")}
    codes = codes[shared_indices]
    return _sum_pivot_counts(
        make_structured_array(
            _PIVOT_COUNTS_EXCHANGE.dtype,
            **doc_fields,
            rank=ranks[codes],
            pivot=pivots[codes],
            count=1,
        )
    )


def _build_bucket_results(columns: Columns) -> Columns:
    """Pad ``columns`` to ``_BUCKET_RESULT_SCHEMA``, filling the missing columns with nulls."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return {
        field.split()[0]: nulls for field in _BUCKET_RESULT_SCHEMA.split(",")
    } | columns


def _defer_postings(
    bucket: int, postings: np.ndarray, common_shingles: dict[str, np.ndarray]
) -> Columns:
    """Convert a chunk of a skewed bucket's postings to plain rows for Spark to aggregate."""
    shingle_keys = postings["shingle"].astype(np.int64)
    common_indices = pa.array(shingle_keys, mask=~postings["is_common"])
    common_fields = {
        name: pa.array(common_shingles[name]).take(common_indices)
        for name in ("rank", "pivot")
    }
    return {
        "doc_id": postings["doc_id"],
        "needed": postings["needed"],
        "shingle": shingle_keys | bucket << 32,
        **common_fields,
    }


def _count_deferred_pivots(postings: DataFrame) -> DataFrame:
    """Compute the same counts as ``_shares`` for the rows from ``_defer_postings``, using a salted join."""
    group_cols = ["doc_id", "needed", "rank", "pivot"]
    salt = pmod(xxhash64("doc_id"), NUM_SALTS).alias("salt")
    rare_postings = postings.where(isnull("rank")).select(
        "doc_id", "needed", "shingle", salt
    )
    shingle_stats = rare_postings.groupBy("shingle").agg(
        count("*").alias("rank"),
        F.min("doc_id").alias("pivot"),
        collect_set("salt").alias("salt"),
    )
    shared_postings = rare_postings.join(
        shingle_stats.where("rank > 1").withColumn("salt", explode("salt")),
        ["shingle", "salt"],
    )
    return (
        shared_postings.select(*group_cols)
        .union(postings.where(isnotnull("rank")).select(*group_cols))
        .groupBy(*group_cols)
        .count()
    )


def _select_prefix_pivots(_bucket: int, shares: np.ndarray) -> Columns:
    """Return the pivots of each document's prefix shingles, those followed by at least ``needed - 1`` others."""
    shares = _sum_pivot_counts(shares)
    is_doc_start = run_start_mask(shares["doc_id"], shares["needed"])
    offsets = lengths_to_offsets(shares["count"])
    doc_offsets = np.append(offsets[:-1][is_doc_start], offsets[-1])
    doc_indices = np.cumsum(is_doc_start) - 1
    in_prefix = doc_offsets[doc_indices + 1] - offsets[:-1] >= shares["needed"]
    candidates = np.stack(
        [shares["doc_id"], shares["pivot"], np.diff(doc_offsets)[doc_indices]]
    )
    return dict(
        zip(
            ("doc_id", "pivot", "n_shared"),
            np.unique(candidates[:, in_prefix], axis=1),
            strict=True,
        )
    )


def assign_pivot_regions(
    texts: DataFrame, shingle_words: int, percent: int, n_shingles: int
) -> DataFrame:
    """Return ``(doc_id, pivot)`` rows such that documents with a similarity of at least ``percent`` share a pivot.

    Each row also has ``n_shared``, an upper bound on how many of the document's shingles occur in other documents.
    ``n_shingles`` is the total across all documents, used to split the shuffle into evenly sized buckets.
    """
    spark = texts.sparkSession
    common_broadcast = spark.sparkContext.broadcast(
        _find_common_shingles(texts, shingle_words)
    )
    n_buckets = max(
        n_shingles // _POSTINGS_PER_BUCKET,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )

    def emit_partition_postings(batches: Batches) -> Iterator[Columns]:
        common_hashes = pa.array(common_broadcast.value["shingle"])
        return (
            _emit_postings(batch, shingle_words, percent, common_hashes, n_buckets)
            for batch in slice_batches(batches)
        )

    def serialize_counts(shares: np.ndarray) -> Columns:
        return _PIVOT_COUNTS_EXCHANGE.parcels(
            shares, splitmix64_mix(shares["doc_id"]) % np.uint64(n_buckets), n_buckets
        )

    def serialize_count_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield serialize_counts(
                make_structured_array(
                    _PIVOT_COUNTS_EXCHANGE.dtype,
                    **{name: batch[name].to_numpy() for name in batch.schema.names},
                )
            )

    def reduce_bucket(_bucket: int, postings: np.ndarray) -> Columns:
        return _build_bucket_results(
            serialize_counts(_shares(postings, common_broadcast.value))
        )

    def defer_skewed_bucket(bucket: int, postings: np.ndarray) -> Columns:
        return _build_bucket_results(
            _defer_postings(bucket, postings, common_broadcast.value)
        )

    posting_blocks = map_batches(texts, emit_partition_postings, SHUFFLE_BLOCK_SCHEMA)
    bucket_results = materialize(
        _POSTINGS_EXCHANGE.map_buckets(
            posting_blocks,
            n_buckets,
            reduce_bucket,
            _BUCKET_RESULT_SCHEMA,
            _SKEWED_BUCKET_POSTINGS,
            defer_skewed_bucket,
        )
    )
    count_blocks = bucket_results.select("bucket", "parcel").dropna()
    deferred_postings = bucket_results.where(isnotnull("doc_id"))
    if not deferred_postings.isEmpty():
        count_blocks = count_blocks.union(
            map_batches(
                _count_deferred_pivots(deferred_postings),
                serialize_count_batches,
                SHUFFLE_BLOCK_SCHEMA,
            )
        )
    return _PIVOT_COUNTS_EXCHANGE.map_buckets(
        count_blocks,
        n_buckets,
        _select_prefix_pivots,
        "doc_id long, pivot long, n_shared long",
    )
