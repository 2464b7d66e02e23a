"""Pack documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Each task streams and packs its own partition, so there is no shuffle and a task only holds its open
sequences and lookahead buffer in memory. Partially filled sequences can then be repacked across tasks,
which requires only the lengths of their pieces.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from spendspark.llm.corpus import (
    Batches,
    Columns,
    lengths_to_offsets,
    map_batches,
    slice_batches,
    select_texts,
)
from spendspark.llm.tokenizing import TOKEN_ID_DTYPE, DocumentTokenizer
from spendspark.scratch import materialize_for_join, materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, offset long"
_SEQUENCE_SCHEMA = f"n_tokens long, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"
_TOKENS_PER_BATCH = 1 << 20

_POSITION_COLUMNS = ["sequence_id", "offset"]
_RELOCATION_COLUMNS = [*_POSITION_COLUMNS, "new_id", "new_offset", "new_length"]


class Piece(NamedTuple):
    """A document chunk with zero-based index ``number``, holding ``length`` token ids from offset ``start``."""

    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


class OpenBins:
    """Open bins indexed by free space. Bit ``n`` of a bitmask is set if some bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int):
        self._bins: list[list[list[Piece]]] = [[] for _ in range(capacity)]
        self._rooms = self._count = 0

    def __len__(self) -> int:
        return self._count

    def put(self, pieces: list[Piece], free_space: int) -> None:
        """Add an open bin with the given free space."""
        self._bins[free_space].append(pieces)
        self._rooms |= 1 << free_space
        self._count += 1

    def take_fullest(self, min_free_space: int = 0) -> tuple[list[Piece], int] | None:
        """Pop the fullest bin with at least ``min_free_space`` and return its pieces and free space, or None."""
        candidate_mask = self._rooms >> min_free_space
        if not candidate_mask:
            return None
        free_space = (
            min_free_space + (candidate_mask & -candidate_mask).bit_length() - 1
        )
        pieces = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._rooms ^= 1 << free_space
        self._count -= 1
        return pieces, free_space


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[list[Piece]]:
    """Pack pieces into bins using best fit, yielding each bin as it closes.

    Each piece goes into the fullest open bin that can hold it. If none can, a new bin is opened, closing
    the fullest bin first if ``max_open`` bins are already open.
    """
    bins = OpenBins(capacity)
    for piece in pieces:
        bin_pieces, free_space = bins.take_fullest(piece.length) or ([], capacity)
        bin_pieces.append(piece)
        if free_space == piece.length:
            yield bin_pieces
            continue
        if len(bins) == max_open:
            yield bins.take_fullest()[0]
        bins.put(bin_pieces, free_space - piece.length)
    while bins:
        yield bins.take_fullest()[0]


def _split_into_pieces(
    batches: Batches, tokenizer: DocumentTokenizer, capacity: int
) -> Iterator[Piece]:
    for docs in slice_batches(batches):
        ids, offsets = tokenizer(docs["text"])
        for doc_id, (doc_start, doc_end) in zip(
            docs["doc_id"].to_pylist(), pairwise(offsets.tolist()), strict=True
        ):
            for index, (start, end) in enumerate(
                pairwise([doc_start, *reversed(range(doc_end, doc_start, -capacity))])
            ):
                yield Piece(
                    doc_id,
                    index,
                    start - doc_start,
                    end - start,
                    ids[start:end].tobytes(),
                )


def _sort_longest_first(pieces: Iterator[Piece], lookahead: int) -> Iterator[Piece]:
    while window := list(islice(pieces, lookahead)):
        window.sort(key=lambda piece: piece.length)
        while window:
            yield window.pop()


def _bins_to_sequences(bins: list[list[Piece]]) -> Columns:
    bin_offsets = [
        lengths_to_offsets([piece.length for piece in pieces]).tolist()
        for pieces in bins
    ]
    return {
        "n_tokens": [offsets[-1] for offsets in bin_offsets],
        "ids": [b"".join(piece.ids for piece in pieces) for pieces in bins],
        "pieces": [
            [
                (piece.doc_id, piece.number, piece.start, piece.length, offset)
                for piece, offset in zip(pieces, offsets)
            ]
            for pieces, offsets in zip(bins, bin_offsets, strict=True)
        ],
    }


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    max_open: int = 8192,
    lookahead: int = 16384,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers) and ``pieces``.

    ``end_id`` is appended to every document, so an empty or null text yields one token. Only documents
    longer than ``capacity`` are split, and all their pieces are full length except possibly the first.
    Each window of ``lookahead`` pieces is packed longest first to reduce unused space; a value of 1
    packs pieces in input order.

    Every row is packed, including duplicates and rows with a null id. Each partition is sorted by id and
    text, which breaks all ties, so a retried task produces the same sequences.
    """
    if min(capacity, max_open, lookahead) < 1:
        raise ValueError("capacity, max_open and lookahead must be positive")
    tokenizer = DocumentTokenizer(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        closed_bins = pack_best_fit(
            _sort_longest_first(
                _split_into_pieces(batches, tokenizer, capacity), lookahead
            ),
            capacity,
            max_open,
        )
        while bins := list(islice(closed_bins, _TOKENS_PER_BATCH // capacity + 1)):
            yield _bins_to_sequences(bins)

    sequences = map_batches(
        select_texts(docs).sortWithinPartitions("doc_id", "text"),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with ``ids`` sliced from its sequence at ``offset``.

    ``n_tokens`` is the length of the whole sequence.
    """
    byte_start = col("offset") * TOKEN_ID_DTYPE.itemsize + 1
    byte_length = col("length") * TOKEN_ID_DTYPE.itemsize
    ids = (
        col("ids").substr(byte_start.cast("int"), byte_length.cast("int")).alias("ids")
    )
    pieces = sequences.select("sequence_id", "n_tokens", "ids", inline("pieces"))
    return pieces.select(
        "doc_id", "piece", "start", "length", "sequence_id", "offset", ids, "n_tokens"
    )


def _moves(
    piece_rows: list[dict], capacity: int, max_open: int
) -> Iterator[tuple[int, ...]]:
    """Repack a pool of whole sequences and yield a ``_RELOCATION_COLUMNS`` tuple for each piece.

    Yields nothing if best fit would not reduce the number of sequences.
    """
    sequence_ids = sorted({row["sequence_id"] for row in piece_rows})
    pieces = (
        Piece(None, index, 0, row["length"], b"")
        for index, row in enumerate(piece_rows)
    )
    bins = list(
        pack_best_fit(_sort_longest_first(pieces, len(piece_rows)), capacity, max_open)
    )
    for new_id, bin_pieces in zip(
        sequence_ids, bins if len(bins) < len(sequence_ids) else []
    ):
        offsets = lengths_to_offsets([piece.length for piece in bin_pieces]).tolist()
        for piece, offset in zip(bin_pieces, offsets):
            yield *itemgetter(*_POSITION_COLUMNS)(
                piece_rows[piece.number]
            ), new_id, offset, offsets[-1]


def repack_partial_sequences(
    pieces: DataFrame,
    capacity: int = 1024,
    max_open: int = 8192,
    pool_pieces: int = 65536,
) -> DataFrame:
    """Repack the partially filled sequences in the output of ``explode_pieces`` into fewer sequences.

    Partial sequences from all tasks are hashed by id into pools of about ``pool_pieces`` pieces. Each pool is
    packed using best fit decreasing, and the result is applied only if it reduces the sequence count, so the
    count never grows. Only ``sequence_id``, ``offset`` and ``n_tokens`` are updated; ``length`` is also required,
    and all other columns pass through. Ties are broken by a piece's original position, so the result does not
    depend on the input partitioning.
    """
    if min(capacity, max_open, pool_pieces) < 1:
        raise ValueError("capacity, max_open and pool_pieces must be positive")

    def repack_partition(batches: Batches) -> Iterator[Columns]:
        for _, pool in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("pool")
        ):
            if relocations := list(_moves(list(pool), capacity, max_open)):
                yield dict(zip(_RELOCATION_COLUMNS, zip(*relocations), strict=True))

    materialized_df = materialize(pieces)
    is_full = col("n_tokens") >= capacity
    partial_df = materialized_df.where(~is_full)
    n_pools = partial_df.count() // pool_pieces + 1
    pooled_df = partial_df.select(
        pmod(xxhash64("sequence_id"), n_pools).alias("pool"),
        *_POSITION_COLUMNS,
        "length",
    )
    pooled_df = pooled_df.repartition("pool").sortWithinPartitions(
        "pool", *_POSITION_COLUMNS
    )
    relocations_df = materialize_for_join(
        map_batches(
            pooled_df,
            repack_partition,
            ", ".join(f"{name} long" for name in _RELOCATION_COLUMNS),
        )
    )
    row = col("row")
    for name, source_name in (
        ("sequence_id", "new_id"),
        ("offset", "new_offset"),
        ("n_tokens", "new_length"),
    ):
        row = row.withField(name, coalesce(source_name, f"row.{name}"))
    joined_df = partial_df.select(*_POSITION_COLUMNS, struct("*").alias("row")).join(
        relocations_df, _POSITION_COLUMNS, "left"
    )
    return materialized_df.where(is_full).union(
        joined_df.select(row.alias("row")).select("row.*")
    )
