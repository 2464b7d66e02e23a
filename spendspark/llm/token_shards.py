"""Store a tokenized corpus as shard files, each a compressed, self-indexing wavelet matrix.

A shard file is a single Zstandard frame with a checksum. Its little-endian payload holds ``_HEADER``, the
document ids and end offsets as 64-bit integers, and the bit planes. A Parquet manifest lists each file
with its start position in the corpus. Spark commits the manifest last and unlisted files are ignored,
so failed or retried tasks cannot corrupt the corpus.
"""

import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    monotonically_increasing_id,
    sequence,
)

from spendspark import filesystem, task_files
from spendspark.llm.corpus import (
    Batches,
    Columns,
    lengths_to_offsets,
    to_binary_array,
    map_batches,
    slice_batches,
    select_texts,
)
from spendspark.llm.tokenizing import TOKEN_ID_DTYPE, DocumentTokenizer
from spendspark.llm.wavelet import BitPlane, WaveletMatrix, bitplane_size_bytes
from spendspark.operators.grouping import with_preceding_aggregates
from spendspark.scratch import materialize, scratch_scope

# Magic bytes, then the counts of bit planes, tokens, documents, and non-null document ids.
_HEADER = struct.Struct("<8sQQQQ")
_MAGIC = b"WAVELET1"

_SHARDS_PER_TASK = 4
_POSITIONS_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class Shard:
    """Concatenated documents, where document ``i`` spans the tokens from ``bounds[i]`` to ``bounds[i + 1]``."""

    doc_ids: pa.Int64Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def write(self, path: str) -> None:
        """Write the shard to ``path``. Documents with a null id must come first."""
        non_null_ids = self.doc_ids.drop_null().to_numpy()
        planes = self.tokens.planes
        header = _HEADER.pack(
            _MAGIC, len(planes), self.bounds[-1], len(self.doc_ids), len(non_null_ids)
        )
        parts = [
            header,
            non_null_ids.astype("<i8"),
            self.bounds[1:].astype("<i8"),
            *(plane.packed for plane in planes),
        ]
        with task_files.atomic_write(path) as file:
            file.write(
                zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
                    b"".join(parts)
                )
            )

    @classmethod
    def read(cls, path: str) -> "Shard":
        """Read a shard file, raising an error if it is corrupt."""
        with task_files.open_for_read(path) as file:
            content = zstandard.decompress(file.read())
        magic, n_planes, n_tokens, n_docs, n_ids = _HEADER.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token shard")
        ids_and_offsets = np.frombuffer(content, "<i8", n_ids + n_docs, _HEADER.size)
        packed = np.frombuffer(
            content, np.uint8, offset=_HEADER.size + ids_and_offsets.nbytes
        )
        planes = tuple(
            BitPlane(plane, n_tokens)
            for plane in packed.reshape(n_planes, bitplane_size_bytes(n_tokens))
        )
        doc_ids = pa.concat_arrays(
            [pa.nulls(n_docs - n_ids, pa.int64()), pa.array(ids_and_offsets[:n_ids])]
        )
        return cls(
            doc_ids,
            np.concatenate([[0], ids_and_offsets[n_ids:]]),
            WaveletMatrix(planes),
        )

    def locate(self, positions: np.ndarray) -> Columns:
        """Map each shard-local position to its ``doc_id`` and its ``offset`` within that document."""
        doc_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return {
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.bounds[doc_indices],
        }


def _build_shards(
    batches: Batches, tokenizer: DocumentTokenizer, shard_tokens: int
) -> Iterator[Shard]:
    """Tokenize a partition's documents and yield a shard whenever at least ``shard_tokens`` tokens are buffered."""
    doc_ids, token_arrays, n_tokens = [], [], 0

    def build_shard() -> Shard:
        bounds = lengths_to_offsets([len(doc_tokens) for doc_tokens in token_arrays])
        return Shard(
            pa.array(doc_ids, pa.int64()),
            bounds,
            WaveletMatrix.of(np.concatenate(token_arrays)),
        )

    for batch in slice_batches(batches):
        token_ids, bounds = tokenizer(batch["text"])
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, bounds[1:-1]), strict=True
        ):
            doc_ids.append(doc_id)
            token_arrays.append(doc_tokens)
            n_tokens += len(doc_tokens)
            if n_tokens >= shard_tokens:
                yield build_shard()
                doc_ids, token_arrays, n_tokens = [], [], 0
    if token_arrays:
        yield build_shard()


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
) -> "TokenShards":
    """Tokenize the documents, append ``end_id`` to each, and write them in ascending id order to a new ``folder``.

    An empty or null text is encoded as just ``end_id``. Every row is written, including duplicates. Null
    ids sort first, and rows that share an id are ordered by text. Documents are never split, so a shard
    can exceed ``shard_tokens``.
    """
    spark = docs.sparkSession
    shards = TokenShards(
        spark,
        task_files.require_task_accessible(filesystem.qualify_path(spark, folder)),
    )
    if filesystem.exists(spark, shards.manifest_path):
        raise FileExistsError(f"{folder} holds token shards already")
    tokenizer = DocumentTokenizer(spark, tokenizer_path, end_id)
    root = shards.folder

    def write_partition(batches: Batches) -> Iterator[Columns]:
        for shard in _build_shards(batches, tokenizer, shard_tokens):
            relative_path = f"shards/{uuid.uuid4().hex}.wavelet"
            shard.write(f"{root}/{relative_path}")
            yield {
                "file": [relative_path],
                "n_docs": [len(shard.doc_ids)],
                "n_tokens": shard.bounds[-1:],
            }

    sorted_df = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    files_df = map_batches(
        sorted_df, write_partition, "file string, n_docs long, n_tokens long"
    )
    with scratch_scope(spark):
        numbered_df = materialize(
            files_df.withColumn("shard", monotonically_increasing_id())
        )
        manifest_df = with_preceding_aggregates(
            numbered_df, [], ["shard"], {"start": (F.sum, "n_tokens")}
        )
        manifest_df.fillna({"start": 0}).write.parquet(shards.manifest_path)
    return shards


@dataclass(frozen=True)
class TokenShards:
    """Reader for the corpus that ``write_shards`` wrote to ``folder``. Positions are corpus-wide token offsets."""

    spark: SparkSession
    folder: str

    @property
    def manifest_path(self) -> str:
        """Path of the manifest that lists the shard files."""
        return f"{self.folder}/manifest"

    def manifest(self) -> DataFrame:
        """Return one row per shard with its ``file``, ``n_docs``, ``n_tokens`` and ``start`` position."""
        return self.spark.read.schema(
            "file string, n_docs long, n_tokens long, start long"
        ).parquet(self.manifest_path)

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (packed as little-endian uint32)."""

        def unpack_documents(shard: Shard, start: int) -> Columns:
            ids = to_binary_array(
                shard.tokens.values().astype(TOKEN_ID_DTYPE), shard.bounds
            )
            bounds = shard.bounds
            return {
                "doc_id": shard.doc_ids,
                "start": start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids,
            }

        return self._each_shard(
            unpack_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count each token's occurrences in the corpus, using two rank queries per bit plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _start: int) -> Columns:
            return {
                "token_id": unique_ids,
                "occurrences": [shard.tokens.count(token) for token in unique_ids],
            }

        shard_counts_df = self._each_shard(
            count_tokens, "token_id long, occurrences long"
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and its ``offset`` within that document."""

        def find_occurrences(shard: Shard, start: int) -> Columns:
            positions = shard.tokens.occurrences(token_id)
            return {"position": start + positions, **shard.locate(positions)}

        return self._each_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id``, ``doc_id`` and ``offset`` at each distinct, in-range ``position``."""
        root = filesystem.qualify_path(self.spark, self.folder)
        position = col("position")
        start = col("start")
        last = col("start") + col("n_tokens") - 1
        blocks = sequence(
            floor(start / _POSITIONS_PER_BLOCK), floor(last / _POSITIONS_PER_BLOCK)
        )
        requested_df = positions.select(
            position.cast("long"), floor(position / _POSITIONS_PER_BLOCK).alias("block")
        )
        candidates_df = requested_df.distinct().join(
            self.manifest().withColumn("block", explode(blocks)), "block"
        )
        by_file_df = (
            candidates_df.where(position.between(start, last))
            .repartition("file")
            .sortWithinPartitions("file")
        )

        def lookup_tokens(batches: Batches) -> Iterator[Columns]:
            read_shard = lru_cache(maxsize=1)(Shard.read)
            for batch in batches:
                for file in batch["file"].unique():
                    rows = batch.filter(pc.equal(batch["file"], file))
                    shard = read_shard(f"{root}/{file}")
                    local_positions = pc.subtract(
                        rows["position"], rows["start"]
                    ).to_numpy()
                    yield {
                        "position": rows["position"],
                        "token_id": shard.tokens.access(local_positions),
                    } | shard.locate(local_positions)

        return map_batches(
            by_file_df,
            lookup_tokens,
            "position long, token_id long, doc_id long, offset long",
        )

    def _each_shard(
        self, func: Callable[[Shard, int], Columns], schema: str
    ) -> DataFrame:
        root = filesystem.qualify_path(self.spark, self.folder)
        manifest_df = self.manifest()

        def process_partition(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield func(Shard.read(f"{root}/{entry['file']}"), entry["start"])

        return map_batches(
            manifest_df.repartition(manifest_df.count() // _SHARDS_PER_TASK + 1),
            process_partition,
            schema,
        )
