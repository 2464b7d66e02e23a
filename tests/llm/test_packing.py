"""Tests that sequence packing follows bounded-space best fit, preserves every token and wastes little capacity."""

import random
import zlib

import numpy as np
import pytest

from spendspark.llm import packing, queries
from spendspark.llm.tokenizing import vocabulary_path
from tests.llm.texts import documents, make_reference_encoder

VOCABULARY = "byte_bpe_50k.json"


def reference_bin_fills(lengths, capacity, max_open):
    """Return the fill level of each bin, using a linear scan of the open bins for every piece."""
    closed_fills, open_fills = [], []
    for length in lengths:
        fill = max(
            (fill for fill in open_fills if fill + length <= capacity), default=0
        )
        if fill:
            open_fills.remove(fill)
        if fill + length < capacity and len(open_fills) == max_open:
            closed_fills.append(open_fills.pop(open_fills.index(max(open_fills))))
        (closed_fills if fill + length == capacity else open_fills).append(
            fill + length
        )
    return closed_fills + sorted(open_fills, reverse=True)


def expected_pieces(rows, capacity):
    encode = make_reference_encoder(VOCABULARY)
    for doc_id, text in rows:
        ids = np.array(encode(text), "<u4")
        starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]), strict=True)
        ):
            yield doc_id, piece_index, start, len(piece), zlib.crc32(piece)


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths.get(piece.sequence_id, 0)
        lengths[piece.sequence_id] = piece.offset + piece.length
    return list(lengths.values())


@pytest.mark.parametrize("max_open", [1, 2, 7, 500])
def test_bitset_best_fit_matches_linear_scan(max_open):
    lengths = random.Random(max_open).choices(range(1, 101), k=2000)
    bins = packing.pack_best_fit(
        (packing.Piece(1, 0, 0, length, b"") for length in lengths), 100, max_open
    )
    assert [
        sum(piece.length for piece in bin_pieces) for bin_pieces in bins
    ] == reference_bin_fills(lengths, 100, max_open)


def make_packed_pieces(spark, bins):
    """Build a DataFrame of pieces from each sequence's piece lengths, with extra columns to expose name collisions."""
    rows = [
        (
            sequence_id,
            sum(lengths[:index]),
            length,
            sum(lengths),
            f"{sequence_id}/{index}",
            None,
        )
        for sequence_id, lengths in enumerate(bins)
        for index, length in enumerate(lengths)
    ]
    schema = "sequence_id long, offset long, length long, n_tokens long, row string, pool int"
    return spark.createDataFrame(rows, schema)


def test_empty_input():
    sequences_df = packing.pack(documents([]), vocabulary_path(VOCABULARY), 2)
    assert (
        sequences_df.collect()
        == packing.repack_partial_sequences(
            packing.explode_pieces(sequences_df)
        ).collect()
        == []
    )
