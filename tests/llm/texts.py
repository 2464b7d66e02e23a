"""Synthetic test documents: random prose, near-duplicates and edge-case rows."""

import random
from collections.abc import Callable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from spendspark.llm.tokenizing import vocabulary_path
from tests.building import table

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = "bucket key kept others score start ids spans page link region group count words checksum n_words a.b".split()

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "tré",
        "sun",
        "ße",
        "or",
        "bel",
        "Qua",
        "ñi",
        "ve",
        "dom",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
        ).rstrip(" ,.\n")
        + "."
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_edge_case_rows() -> Rows:
    """Return rows covering nulls, empty, long and repetitive texts, unusual characters, duplicates and an ID with two texts."""
    return [
        (-5, None),
        (900, ""),
        (901, " \t\n\r\v\f"),
        (902, "one"),
        (
            903,
            "It's  2 o'clock\r\n\n  <|endoftext|> \x00\x1c\x85\xa0 x\u2028 e\u0301 İΣ 漢字\u3000 🙂👍🏽 \n",
        ),
        (904, generate_text(904, 30_000)),
        (905, "la " * 2000),
        (906, generate_text(906, 120)),
        (906, generate_text(906, 120)),
        (907, generate_text(907, 90)),
        (907, generate_text(908, 90)),
        (None, generate_text(909, 80)),
        (None, None),
        (2**62, generate_text(910, 60)),
    ]


def documents(rows: Rows, n_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame, with extra columns to expose name collisions in the operators."""
    docs_df = table("doc_id long, text string", rows).repartition(n_partitions)
    return docs_df.select(
        "*",
        length("text").alias("n_chars"),
        *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES),
    )


def to_document_rows(rows: Rows) -> list[tuple]:
    """Return the contents of ``documents(rows)`` as tuples."""
    return [
        (doc_id, text, None if text is None else len(text), *CONFLICTING_COLUMN_NAMES)
        for doc_id, text in rows
    ]


def make_embeddings_df(rows: list[tuple], n_partitions: int = 3) -> DataFrame:
    """Build a DataFrame of IDs and integer vectors, with extra columns to expose name collisions in the operators."""
    conflicting_names = [
        *CONFLICTING_COLUMN_NAMES,
        "row",
        "cell",
        "shard",
        "rank",
        "salt",
        "copies",
        "weight",
        "digest",
        "whitened",
    ]
    vectors_df = table("vec_id long, vector array<long>", rows).repartition(
        n_partitions
    )
    return vectors_df.select(
        "*", *(lit(name).alias(name) for name in conflicting_names)
    )


def make_reference_encoder(vocabulary_name: str) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text with the ``tokenizers`` library and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
