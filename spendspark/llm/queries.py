"""Predefined queries that run each operator on a folder of Parquet tables and report per-document results.

When an operator's output is as large as the corpus, the query returns a digest of it instead.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_remove,
    col,
    crc32,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from spendspark import filesystem
from spendspark.llm import (
    byte_bpe,
    exact_dedup,
    jaccard_join,
    packing,
    quality,
    suffix_dedup,
    token_alignment,
    token_shards,
    toxicity,
    toxicity_training,
    vector_search,
    whitening,
)
from spendspark.llm.tokenizing import vocabulary_path
from spendspark.llm.vectors import quantise
from spendspark.scratch import run_and_materialize, new_scratch_path

END_ID = 2
SEQUENCE_TOKENS = 1024
TOXICITY_THRESHOLD = 0.7
NUM_NEIGHBOURS = 5
WHITENED_COMPONENTS = 32

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if they are in a few files too small for Spark to split."""
    docs = read_table(spark, folder)
    n_cores = spark.sparkContext.defaultParallelism
    files = docs.inputFiles()
    file_sizes = (filesystem.status(spark, unquote(file))[1] for file in files)
    return (
        docs.repartition(n_cores)
        if len(files) < n_cores and max(file_sizes, default=0) < _ROW_GROUP_BYTES
        else docs
    )


def token_shard_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as wavelet shards, then read back each document's offset, token count and checksum."""
    tokenizer_path = vocabulary_path("word_bpe_49k.json")
    shards = token_shards.write_shards(
        read_table(spark, folder), new_scratch_path(spark), tokenizer_path, END_ID
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _select_piece_columns(docs: DataFrame, extra_column: str) -> DataFrame:
    pieces = packing.explode_pieces(
        packing.pack(
            docs, vocabulary_path("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        extra_column,
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences in one pass and return each piece's position, checksum and ``ids``."""
    return _select_piece_columns(docs, "ids")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in the training sequences after repacking partial sequences across tasks."""
    pieces = _select_piece_columns(read_table(spark, folder), "n_tokens")
    return packing.repack_partial_sequences(pieces, SEQUENCE_TOKENS).drop("n_tokens")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    return exact_dedup.build_index(
        read_table(spark, folder).select("doc_id", "text"), new_scratch_path(spark)
    ).members()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and the number of lines removed by each rule."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    rule_columns = [f"n_{rule}_lines" for rule in (*quality.LINE_RULES, "repeated")]
    return quality.assess_quality(read_repartitioned_documents(spark, folder)).select(
        "doc_id", *base_columns, "kept", *rule_columns, "lost_chars"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third."""
    docs = read_repartitioned_documents(spark, folder)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = toxicity_training.fit(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    hit_columns = ["n_hits", "n_misspelt", "n_quoted"]
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *hit_columns
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join.find_duplicate_components(
        read_repartitioned_documents(spark, folder)
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    round_trip_df = byte_bpe.round_trip(
        read_repartitioned_documents(spark, folder),
        vocabulary_path("byte_bpe_multi_50k.tiktoken"),
    )
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a digest of the rest.

    Fifty words are often shorter than 400 bytes, so ``text`` is the document with duplicate fifty-word passages
    removed, as counted by ``n_passages`` and ``passage_bytes``. A document that is duplicated in its entirety
    is flagged ``is_copy``; it has no remaining text and a passage count of zero.
    """
    passage_lengths = transform("passages", lambda span: span["end"] - span["first"])
    partial_passage_lengths = array_remove(passage_lengths, col("n_bytes"))
    return suffix_dedup.find_repeats_and_passages(
        read_repartitioned_documents(spark, folder)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        size(partial_passage_lengths).cast("long").alias("n_passages"),
        aggregate(
            partial_passage_lengths,
            lit(0).cast("long"),
            lambda total, length: total + length,
        ).alias("passage_bytes"),
        array_contains(passage_lengths, col("n_bytes")).alias("is_copy"),
        "text",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours by inner product of every 50th embedding, excluding itself.

    Vectors are quantised in steps of 1/256.
    """
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise("embedding", 256).alias("vector")
    )
    query_vectors = vectors.where(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )

    def search() -> DataFrame:
        return vector_search.build_index(vectors, new_scratch_path(spark)).search(
            query_vectors, NUM_NEIGHBOURS, skip_own_id=True
        )

    return run_and_materialize(spark, search)


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common its links are in the corpus."""
    tokenizer_paths = vocabulary_path("byte_bpe_50k.json"), vocabulary_path(
        "piece_bpe_32k.model"
    )
    alignment = token_alignment.align_tokens(
        read_repartitioned_documents(spark, folder),
        new_scratch_path(spark),
        *tokenizer_paths,
    )
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return (
        alignment.link_scores()
        .join(alignment.as_text().select("row", digest), "row")
        .drop("row")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's top 32 whitened components, one per row, along with the fit statistics.

    Values are quantised in steps of 1/64 and offset by one million steps, which centring must cancel exactly.
    """
    vector = quantise("embedding", 64, offset=1_000_000).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    whitened_df, model, identity_error = whitening.whiten(vectors, WHITENED_COMPONENTS)
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.mean.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        lit(identity_error).alias("identity_error"),
    )
