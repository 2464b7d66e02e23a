"""Exact substring deduplication using a sparse suffix array over the corpus.

Following Lee et al. (2022), a byte is removed if it lies in a fixed-length *window* that also occurs at
another position. Sorting all suffixes would shuffle every byte hundreds of times, so each window selects
an *anchor* (its minimizer) based only on its content. Only the suffixes at anchors are sorted, each with
its preceding bytes. Equal windows have equal anchors, so no match is missed.

1. Range-partition the suffixes by prefix into evenly sized buckets, using sampled splitters. A position
   hash breaks ties, which spreads very frequent passages across many buckets and avoids skew.
2. Sort each bucket with multikey quicksort and mark its duplicate windows.
3. Equal windows in different buckets share a prefix with a splitter between them. Truncate such
   suffixes to that prefix, reverse them, and repeat steps 1 and 2.
4. Compare the few that lie on a bucket boundary in both passes window by window.

Matches are always determined by comparing bytes, never hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spendspark.functions.columns import bind_once, make_struct
from spendspark.llm.corpus import (
    Batches,
    Columns,
    restore_document_columns,
    lengths_to_offsets,
    to_binary_array,
    flatten_to_bytes,
    map_batches,
    pack_other_columns,
    select_texts,
)
from spendspark.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    Exchange,
    make_structured_array,
    run_start_mask,
    splitmix64_mix,
)
from spendspark.llm.suffix_sorting import (
    WORD_BYTES,
    common_prefix_lengths,
    compute_match_extents,
    find_window_minimizers,
)
from spendspark.operators.grouping import union_all
from spendspark.scratch import broadcast_if_small, materialize, run_and_materialize

# A repeat of this many words counts as a copied passage. Even short words take four bytes, including the space.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 4 * PASSAGE_WORDS

# Splitters are broadcast, so their number is capped. Oversized ranges are sub-partitioned by hash.
MAX_SPLITTERS = 1 << 17

_SAMPLES_PER_BUCKET = 32
_WINDOWS_PER_STEP = 1 << 17
_SHUFFLE_BATCH_BYTES = 12 << 20

# Documents are keyed by id and checksum, to distinguish different texts with a duplicate or null id.
_SOURCE_KEY_COLUMNS = ["source_id", "checksum"]
_SPANS_TYPE = "array<struct<first: long, end: long>>"
_MATCH_SCHEMA = (
    "source_id long, checksum long, first long, end long, anchor int, fragment binary"
)


@dataclass(frozen=True)
class _SuffixLayout:
    """Binary layout of the suffix records for a given window length."""

    window: int

    @cached_property
    def lead(self) -> int:
        """Minimizer length in bytes: long enough to be selective, but short relative to the window."""
        return 1 << max(0, (self.window // 8).bit_length() - 1)

    @cached_property
    def width(self) -> int:
        return -(-self.window // WORD_BYTES) * WORD_BYTES

    @cached_property
    def key(self) -> np.dtype:
        return np.dtype(f"S{self.width + WORD_BYTES}")

    @cached_property
    def dtype(self) -> np.dtype:
        """Record dtype. A nonzero ``loops_until`` is the end offset of a periodic region that repeats this record."""
        position_fields = [
            (name, "<i8") for name in (*_SOURCE_KEY_COLUMNS, "position", "loops_until")
        ]
        length_fields = [("n_before", "<i4"), ("n_after", "<i4")]
        return np.dtype(
            [*position_fields, *length_fields, ("around", "u1", (2 * self.width,))]
        )

    def records(
        self, data: np.ndarray, anchors: np.ndarray, **fields: np.ndarray
    ) -> np.ndarray:
        """Build the suffix records at ``anchors``, with ``around`` centered on each anchor."""
        context = sliding_window_view(np.pad(data, self.width), 2 * self.width)[anchors]
        return make_structured_array(
            self.dtype,
            around=context * self.inside(fields["n_before"], fields["n_after"]),
            **fields,
        )

    def inside(self, n_before: np.ndarray, n_after: np.ndarray) -> np.ndarray:
        """Return a mask of the ``around`` bytes within the given distances of the anchor."""
        masks = sliding_window_view(
            np.repeat([False, True, False], self.width), self.width
        )
        return np.hstack([masks[n_before], masks[2 * self.width - n_after]])

    def keys(self, suffixes: np.ndarray) -> np.ndarray:
        """Return each suffix's partition key: its prefix followed by a position hash to break ties."""
        tiebreaker = (
            _hash_positions(suffixes)
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, WORD_BYTES)
        )
        return (
            np.hstack([suffixes["around"][:, self.width :], tiebreaker])
            .view(self.key)
            .ravel()
        )


def _hash_positions(suffixes: np.ndarray) -> np.ndarray:
    return splitmix64_mix(
        splitmix64_mix(suffixes["source_id"] ^ suffixes["checksum"]).view(np.int64)
        + suffixes["position"]
    )


def _extract_anchored_suffixes(
    docs: pa.RecordBatch, layout: _SuffixLayout
) -> Iterator[np.ndarray]:
    """Yield one record per anchor, containing only the bytes of the windows that selected it."""
    data, doc_offsets = flatten_to_bytes(docs["text"])
    source_keys = {name: docs[name].to_numpy() for name in _SOURCE_KEY_COLUMNS}
    for offset in range(0, len(data) - layout.window + 1, _WINDOWS_PER_STEP):
        chunk = data[offset : offset + _WINDOWS_PER_STEP + layout.window - 1]
        doc_bounds = doc_offsets - offset
        minimizers = find_window_minimizers(chunk, layout.window, layout.lead)
        is_run_start = run_start_mask(minimizers)
        is_run_start[doc_bounds[(doc_bounds >= 0) & (doc_bounds < len(minimizers))]] = (
            True
        )
        first_window = np.flatnonzero(is_run_start)
        doc_idx = np.searchsorted(doc_bounds, first_window, side="right") - 1
        last_window = np.minimum(
            np.append(first_window[1:], len(minimizers)) - 1,
            doc_bounds[doc_idx + 1] - layout.window,
        )
        valid_runs = np.flatnonzero(first_window <= last_window)
        for run_idx in np.array_split(
            valid_runs,
            len(valid_runs) * layout.dtype.itemsize // _SHUFFLE_BATCH_BYTES + 1,
        ):
            anchors = minimizers[first_window[run_idx]].astype(np.int64)
            extents = {
                "n_before": anchors - first_window[run_idx],
                "n_after": last_window[run_idx] + layout.window - anchors,
            }
            key_fields = {
                name: values[doc_idx[run_idx]] for name, values in source_keys.items()
            }
            suffixes = layout.records(
                chunk,
                anchors,
                position=anchors - doc_bounds[doc_idx[run_idx]],
                **extents,
                **key_fields,
            )
            yield _collapse_periodic_suffixes(suffixes, doc_idx[run_idx])


def _collapse_periodic_suffixes(
    suffixes: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Collapse each run of equal records into one, since periodic text has an anchor in every period."""
    is_run_start = run_start_mask(doc_idx, suffixes["n_before"], suffixes["n_after"])
    candidates = np.flatnonzero(~is_run_start)
    is_run_start[candidates] = (
        suffixes["around"][candidates] != suffixes["around"][candidates - 1]
    ).any(axis=1)
    if is_run_start.all():
        return suffixes
    first_idx = np.flatnonzero(is_run_start)
    last_idx = np.append(first_idx[1:], len(suffixes)) - 1
    collapsed = suffixes[first_idx]
    collapsed["loops_until"] = np.where(
        last_idx > first_idx, (suffixes["position"] + suffixes["n_after"])[last_idx], 0
    )
    return collapsed


def _extract_reversed_suffixes(
    fragments: pa.RecordBatch, layout: _SuffixLayout
) -> Iterator[np.ndarray]:
    """Yield suffix records for the reversed fragments. The offset before byte ``p`` maps to ``-p``."""
    data, offsets = flatten_to_bytes(fragments["fragment"])
    n_after = fragments["anchor"].to_numpy() + layout.lead
    extents = {"n_before": np.diff(offsets) - n_after, "n_after": n_after}
    key_fields = {name: fragments[name].to_numpy() for name in _SOURCE_KEY_COLUMNS}
    position = -(fragments["first"].to_numpy() + n_after)
    yield layout.records(
        data[::-1],
        len(data) - offsets[:-1] - n_after,
        position=position,
        **extents,
        **key_fields,
    )


def _batch_suffixes(batches: Batches, layout: _SuffixLayout) -> Iterator[np.ndarray]:
    """Yield the suffixes of documents or fragments in batches large enough to compress well."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        for chunk in (
            _extract_anchored_suffixes
            if "text" in batch.column_names
            else _extract_reversed_suffixes
        )(batch, layout):
            buffer.append(chunk)
            if sum(chunk.nbytes for chunk in buffer) >= _SHUFFLE_BATCH_BYTES:
                suffixes, buffer = np.concatenate(buffer), []
                yield suffixes
    if buffer:
        yield np.concatenate(buffer)


def _compute_range_splitters(
    df: DataFrame, layout: _SuffixLayout, bucket_suffixes: int
) -> tuple[np.ndarray, int]:
    """Return sorted keys that partition the suffixes into even ranges, and the number of buckets per range."""
    samples_per_bucket = min(_SAMPLES_PER_BUCKET, bucket_suffixes)

    def sample_keys(batches: Batches) -> Iterator[Columns]:
        for suffixes in _batch_suffixes(batches, layout):
            is_sampled = (_hash_positions(suffixes) >> np.uint64(32)) % np.uint64(
                bucket_suffixes
            ) < samples_per_bucket
            yield {"key": layout.keys(suffixes[is_sampled]).tolist()}

    sample_df = materialize(map_batches(df, sample_keys, "key binary"))
    buckets_per_range = sample_df.count() // (samples_per_bucket * MAX_SPLITTERS) + 1
    ranked_df = sample_df.orderBy("key").withColumn(
        "rank", monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    )
    splitter_rows = (
        ranked_df.where(col("rank") % (samples_per_bucket * buckets_per_range) == 0)
        .select("key")
        .collect()
    )
    return (
        np.sort(np.array([bytes(row["key"]) for row in splitter_rows], layout.key)),
        buckets_per_range,
    )


def _find_bucket_matches(
    suffixes: np.ndarray, boundaries: np.ndarray, layout: _SuffixLayout
) -> Columns:
    """Return a bucket's repeated spans, and the fragments that may have a match across its ``boundaries``."""
    before = suffixes["around"][:, layout.width - 1 :: -1]
    after = suffixes["around"][:, layout.width :]
    n_before = suffixes["n_before"]
    n_after = suffixes["n_after"]
    position = suffixes["position"]
    left_extent, right_extent = compute_match_extents(
        (before, n_before), (after, n_after), layout.window, layout.lead
    )
    is_periodic = suffixes["loops_until"] > 0
    left_extent = np.where(is_periodic, n_before, left_extent)
    right_extent = np.where(
        is_periodic, suffixes["loops_until"] - position, right_extent
    )
    match_idx = np.flatnonzero(right_extent)

    boundary_lcp = np.zeros(len(suffixes), np.int64)
    for boundary in boundaries.view(np.uint8).reshape(-1, layout.key.itemsize):
        boundary_lcp = np.maximum(
            boundary_lcp,
            np.minimum(common_prefix_lengths(after, boundary[: layout.width]), n_after),
        )
    fragment_idx = np.flatnonzero(
        (boundary_lcp >= layout.lead) & (n_before + boundary_lcp >= layout.window)
    )
    fragment_bytes = suffixes["around"][fragment_idx][
        layout.inside(n_before[fragment_idx], boundary_lcp[fragment_idx])
    ]
    fragments = to_binary_array(
        fragment_bytes,
        lengths_to_offsets(n_before[fragment_idx] + boundary_lcp[fragment_idx]),
    )

    output_idx = np.concatenate([match_idx, fragment_idx])
    return {
        **{name: suffixes[name][output_idx] for name in _SOURCE_KEY_COLUMNS},
        "first": position[output_idx]
        - np.concatenate([left_extent[match_idx], n_before[fragment_idx]]),
        "end": position[output_idx]
        + np.concatenate([right_extent[match_idx], boundary_lcp[fragment_idx]]),
        "anchor": n_before[output_idx],
        "fragment": pa.concat_arrays(
            [pa.nulls(len(match_idx), fragments.type), fragments]
        ),
    }


def _run_sort_pass(
    df: DataFrame, layout: _SuffixLayout, bucket_suffixes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans that repeat within a bucket, and the fragments that lie on a bucket boundary."""
    splitters, buckets_per_range = _compute_range_splitters(df, layout, bucket_suffixes)
    splitters_bc = df.sparkSession.sparkContext.broadcast(splitters)
    exchange = Exchange(layout.dtype, by_column=False)
    n_buckets = (len(splitters) + 1) * buckets_per_range

    def partition_suffixes(batches: Batches) -> Iterator[Columns]:
        for suffixes in _batch_suffixes(batches, layout):
            prefixes = suffixes["around"][:, layout.width : layout.width + layout.lead]
            sub_buckets = splitmix64_mix(
                prefixes @ splitmix64_mix(np.arange(1, layout.lead + 1))
            ) % np.uint64(buckets_per_range)
            range_ids = np.searchsorted(
                splitters_bc.value, layout.keys(suffixes), side="right"
            )
            yield exchange.parcels(
                suffixes,
                range_ids * buckets_per_range + sub_buckets.astype(np.int64),
                n_buckets,
            )

    def search_bucket(bucket: int, suffixes: np.ndarray) -> Columns:
        return _find_bucket_matches(
            suffixes,
            splitters_bc.value[
                max(bucket // buckets_per_range - 1, 0) : bucket // buckets_per_range
                + 1
            ],
            layout,
        )

    blocks_df = map_batches(df, partition_suffixes, SHUFFLE_BLOCK_SCHEMA)
    matches_df = materialize(
        exchange.map_buckets(blocks_df, n_buckets, search_bucket, _MATCH_SCHEMA)
    )
    return matches_df.where(isnull("fragment")).select(
        *_SOURCE_KEY_COLUMNS, "first", "end"
    ), matches_df.where(isnotnull("fragment"))


def _find_shared_windows(fragments: DataFrame, window: int) -> DataFrame:
    """Return the span of each fragment covered by windows that also occur in another fragment."""
    join_keys = ["fragment", "anchor"]
    distinct_df = materialize(
        fragments.groupBy(*join_keys)
        .count()
        .withColumn("number", monotonically_increasing_id())
    )
    starts_df = distinct_df.select(
        "*", explode(sequence(lit(0), length("fragment") - window)).alias("start")
    )
    content = col("fragment").substr(col("start") + 1, lit(window)).alias("content")
    windows_df = starts_df.select("number", "count", "start", content)
    duplicates_df = (
        windows_df.groupBy("content")
        .agg(F.sum("count").alias("copies"))
        .where("copies > 1")
    )
    extent_aggs = [F.min("start").alias("low"), (F.max("start") + window).alias("high")]
    extents_df = distinct_df.join(
        windows_df.join(duplicates_df, "content", "semi")
        .groupBy("number")
        .agg(*extent_aggs),
        "number",
    )
    span_cols = [
        (col("first") + col("low")).alias("first"),
        (col("first") + col("high")).alias("end"),
    ]
    return fragments.join(extents_df, join_keys).select(
        *_SOURCE_KEY_COLUMNS, *span_cols
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both their starts and their ends must be in ascending order."""
    run_starts = F.filter(
        spans, lambda span, i: (i == 0) | (span["first"] > get(spans, i - 1)["end"])
    )
    run_ends = F.filter(
        spans,
        lambda span, i: (i == size(spans) - 1)
        | (span["end"] < get(spans, i + 1)["first"]),
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first_span, last_span: make_struct(
            first=first_span["first"], end=last_span["end"]
        ),
    )


def _runs(keyed_df: DataFrame, window: int, bucket_suffixes: int) -> DataFrame:
    """Return ``spans``, the maximal byte ranges covered by repeated windows, for each source that has any."""
    if min(window, bucket_suffixes) < 1:
        raise ValueError("window and bucket_suffixes must be positive")
    layout = _SuffixLayout(window)
    # Record boundaries depend on the preceding texts, so a retried task must read them in the same order.
    sorted_df = keyed_df.select(*_SOURCE_KEY_COLUMNS, "text").sortWithinPartitions(
        *_SOURCE_KEY_COLUMNS
    )
    forward_df, fragments_df = _run_sort_pass(sorted_df, layout, bucket_suffixes)
    backward_df, fragments_df = _run_sort_pass(fragments_df, layout, bucket_suffixes)
    reversed_df = backward_df.union(_find_shared_windows(fragments_df, window))
    spans_df = union_all(
        [
            forward_df,
            reversed_df.withColumns({"first": -col("end"), "end": -col("first")}),
        ]
    )

    # Replace each end with the running maximum, so that both starts and ends are in ascending order.
    spans_df = spans_df.withColumn(
        "end",
        F.max("end").over(Window.partitionBy(*_SOURCE_KEY_COLUMNS).orderBy("first")),
    ).distinct()
    grouped_df = spans_df.groupBy(*_SOURCE_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("first", "end"))).alias("spans")
    )
    return grouped_df.withColumn("spans", bind_once(col("spans"), _merge_spans))


def _find_runs_within_spans(
    spans_df: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Compute ``_runs`` for rows that already have ``spans`` from a shorter window.

    Every occurrence of a long repeat lies within one of those spans, so only the spans are sorted again.
    """

    def extract_segments(text: Column) -> Column:
        candidate_spans = F.filter(
            "spans", lambda span: span["end"] - span["first"] >= window
        )
        return transform(
            candidate_spans,
            lambda span: make_struct(
                offset=span["first"], text=_span_bytes(text, span)
            ),
        )

    def to_document_offsets(span: Column) -> Column:
        return make_struct(
            first=col("offset") + span["first"], end=col("offset") + span["end"]
        )

    segments_df = spans_df.select(
        struct(*_SOURCE_KEY_COLUMNS).alias("owner"),
        inline(bind_once(col("text").cast("binary"), extract_segments)),
    )
    segments_df = materialize(
        segments_df.select(
            "*", "owner.source_id", xxhash64("owner", "offset").alias("checksum")
        )
    )
    runs_df = _runs(segments_df, window, bucket_suffixes).join(
        segments_df.drop("text").distinct(), _SOURCE_KEY_COLUMNS
    )
    spans = sort_array(flatten(collect_list(transform("spans", to_document_offsets))))
    return runs_df.groupBy("owner").agg(spans.alias("spans")).select("owner.*", "spans")


def _attach_runs(
    keyed_df: DataFrame, find_runs: Callable[[], DataFrame], output_col: str = "spans"
) -> DataFrame:
    """Join each row's runs as ``output_col``. Only the narrow runs table remains in the scratch directory."""
    runs_df = broadcast_if_small(
        run_and_materialize(keyed_df.sparkSession, find_runs).withColumnRenamed(
            "spans", output_col
        )
    )
    return keyed_df.join(runs_df, _SOURCE_KEY_COLUMNS, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def _add_repeated_spans(
    texts_df: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    keyed_df = texts_df.withColumns(
        {"source_id": coalesce("doc_id", lit(0)), "checksum": xxhash64("text")}
    )
    return _attach_runs(keyed_df, lambda: _runs(keyed_df, window, bucket_suffixes))


def _span_bytes(text: Column, span: Column) -> Column:
    return text.substr(
        span["first"].cast("int") + 1, (span["end"] - span["first"]).cast("int")
    )


def _remove_spans(whole_characters: bool, spans: str = "spans") -> Column:
    """Return the bytes of ``text`` outside ``spans``. ``whole_characters`` also drops partially covered characters."""

    def concat_gaps(text: Column) -> Column:
        def find_char_boundary(offset: Column, step: int) -> Column:
            """Return the nearest UTF-8 character boundary in direction ``step``. A character has up to four bytes."""
            candidates = [offset + step * distance for distance in range(4)]
            continuation_flags = [
                text.substr(pos.cast("int") + 1, lit(1)).between(b"\x80", b"\xbf")
                for pos in candidates
            ]
            return coalesce(
                *(
                    when(~is_continuation, pos)
                    for is_continuation, pos in zip(
                        continuation_flags, candidates, strict=True
                    )
                ),
                offset,
            )

        def extract_gap(start: Column, end: Column) -> Column:
            start, end = (
                (find_char_boundary(start, 1), find_char_boundary(end, -1))
                if whole_characters
                else (start, end)
            )
            return _span_bytes(text, make_struct(first=start, end=end)).cast("string")

        gap_starts = array_prepend(f"{spans}.end", 0)
        gap_ends = array_append(f"{spans}.first", length(text))
        return array_join(zip_with(gap_starts, gap_ends, extract_gap), "").cast(
            "binary"
        )

    return bind_once(col("text").cast("binary"), concat_gaps)


def _filter_passage_spans(min_bytes: int, min_words: int) -> Column:
    """Return the ``spans`` with at least ``min_bytes`` bytes or at least ``min_words`` words."""

    def filter_spans(text: Column) -> Column:
        def is_passage(span: Column) -> Column:
            n_words = regexp_count(_span_bytes(text, span).cast("string"), lit(r"\S+"))
            return (span["end"] - span["first"] >= min_bytes) | (n_words >= min_words)

        return F.filter("spans", is_passage)

    # Spark does not push predicates into a generator, so the words are counted only once.
    return explode_outer(array(bind_once(col("text").cast("binary"), filter_spans)))


def remove_repeats(
    docs: DataFrame, window: int = 400, bucket_suffixes: int = 1 << 15
) -> DataFrame:
    """Return each document's ``n_bytes``, its removed ``spans`` as maximal byte ranges, and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of ``window`` bytes that also occurs at
    another position, in any document. All occurrences are removed, so no tie-breaking is needed.
    Occurrences may overlap but never cross document boundaries. Nothing is removed from null or empty
    texts, or those shorter than ``window``. Every row is treated as a document, even one with a null id,
    so duplicate rows match each other.

    Each task sorts about ``bucket_suffixes`` suffixes at a time, of ``2 * window`` bytes each.
    """
    spans_df = _add_repeated_spans(select_texts(docs), window, bucket_suffixes)
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    return spans_df.select(
        "doc_id", n_bytes, "spans", _remove_spans(whole_characters=False).alias("kept")
    )


def without_repeats(
    docs: DataFrame,
    window: int = 400,
    bucket_suffixes: int = 1 << 15,
    min_words: int = 0,
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeats``, recomputing ``n_chars`` and preserving the other columns.

    A repeated span shorter than two windows is kept if it has fewer than ``min_words`` words. This allows
    a window small enough to catch passages of short words without removing common stock sentences.

    Partially covered characters are removed entirely. Documents whose entire text is removed are dropped.
    """
    spans_df = _add_repeated_spans(
        select_texts(docs, pack_other_columns()), window, bucket_suffixes
    )
    spans_df = spans_df.withColumn(
        "spans", _filter_passage_spans(2 * window, min_words)
    )
    is_fully_duplicated = exists(
        "spans", lambda span: span["end"] - span["first"] == octet_length("text")
    )
    deduped_df = spans_df.where(~is_fully_duplicated).withColumn(
        "text", _remove_spans(whole_characters=True).cast("string")
    )
    return restore_document_columns(deduped_df, docs, recount=True)


def find_repeats_and_passages(
    docs: DataFrame,
    window: int = 400,
    passage_bytes: int = PASSAGE_BYTES,
    passage_words: int = PASSAGE_WORDS,
    bucket_suffixes: int = 1 << 15,
) -> DataFrame:
    """Return the ``remove_repeats`` columns plus the result of a rule that also uses word counts.

    A byte-based window misses copied passages of short words. ``passages`` holds the spans covered by
    repeated substrings of ``passage_bytes`` that have at least ``passage_words`` words or ``window`` bytes.
    ``text`` has those spans removed, along with any partially covered characters. Edge cases such as null
    texts and duplicate rows are handled as in ``remove_repeats``.
    """
    if passage_bytes > window:
        raise ValueError("passage_bytes must not exceed the window")
    short_spans_df = _add_repeated_spans(
        select_texts(docs), passage_bytes, bucket_suffixes
    )
    # The longer window has larger records, so use fewer per bucket to keep the same size in bytes.
    long_bucket_suffixes = -(-bucket_suffixes * passage_bytes // window)
    all_spans_df = _attach_runs(
        short_spans_df,
        lambda: _find_runs_within_spans(short_spans_df, window, long_bucket_suffixes),
        "long_spans",
    )
    return all_spans_df.withColumn(
        "passages", _filter_passage_spans(window, passage_words)
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        col("long_spans").alias("spans"),
        _remove_spans(whole_characters=False, spans="long_spans").alias("kept"),
        "passages",
        _remove_spans(whole_characters=True, spans="passages")
        .cast("string")
        .alias("text"),
    )
