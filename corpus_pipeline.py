"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is written to Parquet and read back, so losing an executor only recomputes part of
one stage. Every stage except the last preserves its input columns. Null text is treated as empty,
empty input produces empty output, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from spendspark.llm import exact_dedup, jaccard_join, quality, suffix_dedup
from spendspark.llm.queries import pack_documents, read_repartitioned_documents
from spendspark.llm.suffix_dedup import PASSAGE_BYTES, PASSAGE_WORDS
from spendspark.scratch import new_scratch_path, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines, and drop documents that are short, repetitive or lose too much text in cleaning.

    Rows are evaluated independently, including duplicates and rows with a null id.
    """
    return quality.clean_documents(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Identical rows collapse to one."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    return jaccard_join.drop_near_copies(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of each repeated passage, and drop rows that end up empty.

    A passage is at least 50 words and 200 bytes long, or at least 400 bytes regardless of word count.
    """
    return suffix_dedup.without_repeats(
        docs, window=PASSAGE_BYTES, min_words=PASSAGE_WORDS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row. A sequence's training input is its chunks' ``ids``, ordered by ``offset``."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the output of the last one.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_repartitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
