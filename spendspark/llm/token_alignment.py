"""Align the tokens of two tokenizers over a corpus, for cross-tokenizer distillation.

A text is split into *groups* at the byte offsets where both an A token and a B token end (see ``diagonals``).
Every A token is *linked* to every B token in its group. The number of documents in which two ids are linked
determines the best matching B id for each A id.

Texts are tokenized once and never shuffled. Only id pair counts are shuffled, after map-side aggregation.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from spendspark.llm.byte_tokenizers import ByteTokenizer
from spendspark.llm.corpus import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    map_slices,
    slice_batches,
    select_texts,
)
from spendspark.llm.diagonals import find_shared_ends
from spendspark.llm.exchange import run_start_mask
from spendspark.llm.token_groups import (
    ID_BITS,
    TokenGroups,
    format_alignment_codes,
    sum_by_key,
)
from spendspark.scratch import materialize, run_and_materialize

# Maximum number of pair counts to broadcast, at 17 bytes each. Less frequent pairs use a shuffle join.
MAX_BROADCAST_PAIRS = 1 << 21

# A task flushes its partial counts once it holds this many pairs.
_PAIRS_PER_TASK = 1 << 20

# Keep slices small: two tokenizers and their caches leave a task less memory for per-slice arrays.
_SLICE_BYTES = 1 << 20

_SIZES_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long"
_SCORE_COLUMNS = ("n_best", "count_sum")


def _align_batch(
    docs: pa.RecordBatch, tokenizers: tuple[ByteTokenizer, ByteTokenizer]
) -> Columns:
    texts = docs["text"].cast(pa.large_binary())
    encodings = [
        tokenizer(pc.binary_replace_slice(texts, 0, 0, b" "))
        for tokenizer in tokenizers
    ]
    is_valid = (
        encodings[0].is_faithful
        & encodings[1].is_faithful
        & (pc.binary_length(texts).to_numpy() > 0)
    )
    token_masks = [np.repeat(is_valid, encoding.counts) for encoding in encodings]
    token_ids = [
        encoding.ids[mask]
        for encoding, mask in zip(encodings, token_masks, strict=True)
    ]
    end_offsets = [
        np.cumsum(encoding.lengths[mask], dtype=np.int32)
        for encoding, mask in zip(encodings, token_masks, strict=True)
    ]
    a_bounds, b_bounds = (
        np.append(0, last_token_idx + 1)
        for last_token_idx in find_shared_ends(*end_offsets)
    )
    n_a, n_b = (encoding.counts * is_valid for encoding in encodings)
    groups = TokenGroups(
        *token_ids,
        a_bounds,
        b_bounds,
        np.searchsorted(a_bounds, lengths_to_offsets(n_a)),
    )
    sizes = {"n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups.doc_bounds)}
    return {"doc_id": docs["doc_id"], **sizes, "codes": groups.to_codes()}


def align_tokens(
    docs: DataFrame, path: str, a_vocabulary: str, b_vocabulary: str
) -> "Alignment":
    """Align each document's tokens under two ``ByteTokenizer`` vocabulary files and write a new table to ``path``.

    Both tokenizers encode the text with a leading space. A text has no tokens if it is null or empty, or does
    not round-trip byte for byte through both tokenizers. Every row is treated as a document, including
    duplicates and rows with a null id.
    """
    spark = docs.sparkSession
    tokenizers = ByteTokenizer(spark, a_vocabulary), ByteTokenizer(spark, b_vocabulary)
    align_fn = partial(_align_batch, tokenizers=tokenizers)
    aligned_df = map_slices(
        select_texts(docs), align_fn, f"{_SIZES_SCHEMA}, codes binary", _SLICE_BYTES
    )
    aligned_df.withColumn("row", monotonically_increasing_id()).write.parquet(
        path, compression="zstd"
    )
    return Alignment(spark, path)


@dataclass(frozen=True)
class Alignment:
    """The table written to ``path`` by ``align_tokens``. The ``row`` column uniquely identifies each document."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each document's token counts ``n_a`` and ``n_b``, ``n_groups`` and ``codes`` (see ``token_groups``)."""
        return self.spark.read.schema(
            f"row long, {_SIZES_SCHEMA}, codes binary"
        ).parquet(self.path)

    def groups(self) -> DataFrame:
        """Return each document's ``groups`` in order, as structs of ``a_ids`` and ``b_ids``."""

        def decode_groups(docs: pa.RecordBatch) -> Columns:
            decoded = TokenGroups.from_codes(docs["codes"])
            id_lists = map(
                pa.ListArray.from_arrays,
                (decoded.a_bounds, decoded.b_bounds),
                (decoded.a_ids, decoded.b_ids),
            )
            groups = pa.StructArray.from_arrays(list(id_lists), ["a_ids", "b_ids"])
            return {"groups": pa.ListArray.from_arrays(decoded.doc_bounds, groups)}

        return self._per_document(
            decode_groups, "groups array<struct<a_ids: array<int>, b_ids: array<int>>>"
        )

    def as_text(self) -> DataFrame:
        """Return each document's ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``."""
        return self._per_document(
            lambda docs: {"groups": format_alignment_codes(docs["codes"])},
            "groups string",
        )

    def link_counts(self) -> DataFrame:
        """Return the document frequency ``n_docs`` of each linked ``a_id`` and ``b_id`` pair.

        ``is_best`` marks the pairs with the highest ``n_docs`` for their ``a_id``, including ties.
        """

        def count_pairs(batches: Batches) -> Iterator[Columns]:
            pairs = n_docs = empty = np.zeros(0, np.int64)
            for docs in slice_batches(batches, "codes"):
                batch_pairs = TokenGroups.from_codes(docs["codes"]).links().pair
                starts = np.flatnonzero(run_start_mask(batch_pairs))
                doc_counts = np.diff(starts, append=len(batch_pairs))
                pairs, n_docs = sum_by_key(
                    np.append(pairs, batch_pairs[starts]), np.append(n_docs, doc_counts)
                )
                if len(pairs) >= _PAIRS_PER_TASK:
                    yield {"pair": pairs, "n_docs": n_docs}
                    pairs = n_docs = empty
            yield {"pair": pairs, "n_docs": n_docs}

        id_cols = {
            "a_id": shiftright("pair", ID_BITS),
            "b_id": col("pair").bitwiseAND((1 << ID_BITS) - 1),
        }
        partial_counts_df = map_batches(
            self.documents().select("codes"), count_pairs, "pair long, n_docs long"
        )
        grouped_pairs = partial_counts_df.groupBy(
            *(value.cast("int").alias(name) for name, value in id_cols.items())
        )
        # Each window partition is bounded by the vocabulary size of B.
        is_best = col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
        return grouped_pairs.agg(F.sum("n_docs").alias("n_docs")).withColumn(
            "is_best", is_best
        )

    def link_scores(
        self,
        counts: DataFrame | None = None,
        max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Return each document's ``n_links``, ``n_best`` (links whose pair is best) and ``count_sum`` (summed pair counts).

        ``counts`` is a ``link_counts`` result, by default from this corpus; missing pairs count as 0. The most
        frequent pairs are broadcast and looked up map-side, so the join for the rest has no skewed keys.
        """

        def compute_scores() -> DataFrame:
            pair = (
                shiftleft(col("a_id").cast("long"), ID_BITS)
                .bitwiseOR(col("b_id"))
                .alias("pair")
            )
            counts_df = materialize(
                (self.link_counts() if counts is None else counts).select(
                    pair, "n_docs", "is_best"
                )
            )
            is_frequent = _is_frequent_pair(counts_df, max_broadcast_pairs)
            scores_df = materialize(
                self._scored_by(counts_df.where(is_frequent).toArrow().sort_by("pair"))
            )
            rare_df = scores_df.select("row", inline("rare")).join(
                counts_df.where(~is_frequent), "pair"
            )
            terms = when(col("is_best"), col("occurrences")), col("occurrences") * col(
                "n_docs"
            )
            sums = struct(
                *(
                    F.sum(term).alias(name)
                    for name, term in zip(_SCORE_COLUMNS, terms, strict=True)
                )
            )
            scores_df = scores_df.drop("rare").join(
                rare_df.groupBy("row").agg(sums.alias("rest")), "row", "left"
            )
            return scores_df.withColumns(
                {
                    name: col(name) + zeroifnull(f"rest.{name}")
                    for name in _SCORE_COLUMNS
                }
            ).drop("rest")

        return run_and_materialize(self.spark, compute_scores)

    def _scored_by(self, frequent_pairs: pa.Table) -> DataFrame:
        """Score each document against the sorted ``frequent_pairs``, returning unmatched pairs in ``rare``."""
        # Append a sentinel entry that equals no real pair. Lookup misses resolve to it.
        sentinel = {"pair": np.iinfo(np.int64).max, "n_docs": 0, "is_best": False}
        lookup_bc = self.spark.sparkContext.broadcast(
            [
                np.append(frequent_pairs[name].to_numpy(), sentinel[name])
                for name in sentinel
            ]
        )

        def score_batch(docs: pa.RecordBatch) -> Columns:
            (pairs, n_docs, is_best), links = (
                lookup_bc.value,
                TokenGroups.from_codes(docs["codes"]).links(),
            )
            starts = np.flatnonzero(run_start_mask(links.pair))
            lookup_idx = np.searchsorted(pairs, links.pair[starts])
            lookup_idx[pairs[lookup_idx] != links.pair[starts]] = -1
            lookup_idx = np.repeat(lookup_idx, np.diff(starts, append=len(links.pair)))
            totals = {
                name: np.zeros(len(docs), np.int64)
                for name in ("n_links", *_SCORE_COLUMNS)
            }
            for total, weight in zip(
                totals.values(),
                (1, is_best[lookup_idx], n_docs[lookup_idx]),
                strict=True,
            ):
                np.add.at(total, links.doc, links.occurrences * weight)
            unmatched_idx = np.flatnonzero(lookup_idx < 0)
            unmatched_idx = unmatched_idx[np.argsort(links.doc[unmatched_idx])]
            rare_pairs = pa.StructArray.from_arrays(
                [links.pair[unmatched_idx], links.occurrences[unmatched_idx]],
                ["pair", "occurrences"],
            )
            offsets = lengths_to_offsets(
                np.bincount(links.doc[unmatched_idx], minlength=len(docs))
            )
            return totals | {"rare": pa.ListArray.from_arrays(offsets, rare_pairs)}

        rare_schema = "rare array<struct<pair: long, occurrences: long>>"
        return self._per_document(
            score_batch, f"n_links long, n_best long, count_sum long, {rare_schema}"
        )

    def _per_document(
        self, batch_fn: Callable[[pa.RecordBatch], Columns], schema: str
    ) -> DataFrame:
        """Apply ``batch_fn`` to each slice of ``documents``, replacing ``codes`` with the columns it returns."""

        def process_batches(batches: Batches) -> Iterator[Columns]:
            for docs in slice_batches(batches, "codes"):
                yield {name: docs[name] for name in docs.column_names} | batch_fn(docs)

        return map_batches(
            self.documents(), process_batches, f"row long, {_SIZES_SCHEMA}, {schema}"
        )


def _is_frequent_pair(counts_df: DataFrame, limit: int) -> Column:
    """Return ``n_docs >= threshold`` for the smallest power-of-two threshold that selects at most ``limit`` pairs."""
    histogram = (
        counts_df.groupBy(length(F.bin("n_docs")).alias("bits")).count().collect()
    )
    for bits, n_pairs in sorted(histogram, reverse=True):
        limit -= n_pairs
        if limit < 0:
            return col("n_docs") >= 1 << bits
    return lit(True)
