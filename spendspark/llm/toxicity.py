"""Score documents for toxicity using fuzzy lexicon matches weighted by their context.

A *hit* is a word that matches a term exactly or within a small edit distance. It starts with that term's
weight, which is lowered inside a quotation or near a reported-speech word and raised near a second-person
word. A logistic model computes the score from the strongest window of hits, their sum and their density.
"""

from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from spendspark.llm.corpus import Columns, map_slices, select_texts
from spendspark.llm.fuzzy_lexicon import FuzzyLexicon
from spendspark.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# Letters and digits, plus symbols used to obfuscate letters inside a word. Also valid as a Spark regex.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}](?:[\p{L}\p{M}\p{N}@$*!]*[\p{L}\p{M}\p{N}])?"

# Reported-speech and second-person cue words in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says called wrote quote quoted word term slur sagte nannte wort disait appelé mot dijo llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yours dich dein bist toi vous eres tú usted".split()
)

FEATURES = ("peak", "amount", "density")

_QUOTE_MARKS = '"“”„«»'
_find_tokens = regex.compile(rf"{WORD_PATTERN}|[{_QUOTE_MARKS}]|(?:\A|\n)>|\n").findall

# A text is encoded as a sequence of these codes. Term ``n`` is ``_HIT + 2 * n``, plus 1 if misspelt.
_NEW_LINE, _QUOTED_LINE, _QUOTE, _PLAIN, _REPORTING, _ADDRESSING, _HIT = range(7)
_MARKER_CODES = {
    "\n": _NEW_LINE,
    "\n>": _QUOTED_LINE,
    ">": _QUOTED_LINE,
} | dict.fromkeys(_QUOTE_MARKS, _QUOTE)


class Term(NamedTuple):
    """A lowercase lexicon word with its toxicity weights for exact and misspelt matches, both below 1."""

    word: str
    weight: float = 0.9
    misspelt_weight: float = 0.75


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its context rules. Usable untrained; ``toxicity_training.fit`` learns one from labels.

    ``innocent`` is an allowlist of words that resemble a term but are not misspellings of it. ``window`` is the
    number of context words on each side of a hit. ``coefficients`` holds the bias, then one value per ``FEATURES`` entry.
    """

    terms: tuple[Term, ...] = ()
    innocent: frozenset[str] = frozenset()
    max_edits: int = 1
    window: int = 6
    quoted_factor: float = 0.3
    reported_factor: float = 0.6
    coefficients: tuple[float, ...] = (-4.0, 6.0, 1.0, 1.0)

    @cached_property
    def weights(self) -> np.ndarray:
        """Exact and misspelt weights of every term, in hit code order."""
        return np.array(
            [weight for _, *term_weights in self.terms for weight in term_weights]
        )


@lru_cache(maxsize=1)
def _build_lexicon_encoder(
    words: tuple[str, ...], innocent: frozenset[str], max_edits: int
) -> WordCache:
    lexicon = FuzzyLexicon(words, max_edits)
    fixed_codes = dict.fromkeys(innocent, _PLAIN) | _MARKER_CODES
    fixed_codes |= dict.fromkeys(REPORTING_WORDS, _REPORTING) | dict.fromkeys(
        SECOND_PERSON_WORDS, _ADDRESSING
    )

    def encode_token(token: str) -> int:
        if token in fixed_codes:
            return fixed_codes[token]
        match = lexicon.match(token)
        return _PLAIN if match is None else _HIT + 2 * match[1] + (match[0] > 0)

    return WordCache(
        lambda chunks: pa.array(
            [list(map(encode_token, _find_tokens(chunk.lower()))) for chunk in chunks],
            TOKEN_IDS_TYPE,
        )
    )


def _quoted_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens between two quotation marks on one line, or on a line starting with ``>``."""
    is_quoted = np.zeros(len(codes), bool)
    quote_start = None
    in_blockquote = False
    marker_positions = np.flatnonzero(codes < _PLAIN)
    for position, marker in zip(
        [*marker_positions.tolist(), len(codes)],
        [*codes[marker_positions].tolist(), _NEW_LINE],
        strict=True,
    ):
        if marker == _QUOTE and in_blockquote:
            continue
        closes_quote = quote_start is not None and (marker == _QUOTE or in_blockquote)
        if closes_quote:
            is_quoted[quote_start:position] = True
        in_blockquote = marker == _QUOTED_LINE
        quote_start = (
            position
            if in_blockquote or (marker == _QUOTE and not closes_quote)
            else None
        )
    return is_quoted


def _extract_features(codes: np.ndarray, model: ToxicityModel) -> list[float]:
    """Return the ``FEATURES`` and the total, misspelt and quoted hit counts of a document with at least one hit."""
    word_positions = np.cumsum(codes >= _PLAIN)
    hits = np.flatnonzero(codes >= _HIT)
    hit_positions = word_positions[hits]
    hit_types = codes[hits] - _HIT
    is_quoted = _quoted_mask(codes)[hits]

    def find_window_bounds(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(
            positions, hit_positions - model.window
        ), np.searchsorted(positions, hit_positions + model.window, side="right")

    def is_near(cue: int) -> np.ndarray:
        return np.less(*find_window_bounds(word_positions[codes == cue]))

    strength = model.weights[hit_types]
    strength = np.where(is_near(_ADDRESSING), 1 - (1 - strength) ** 2, strength)
    strength *= np.where(is_quoted, model.quoted_factor, 1) * np.where(
        is_near(_REPORTING), model.reported_factor, 1
    )
    cum_log_clean, (start, end) = np.concatenate(
        [[0], np.cumsum(np.log1p(-strength))]
    ), find_window_bounds(hit_positions)
    peak = -np.expm1((cum_log_clean[end] - cum_log_clean[start]).min())
    total = (strength**2).sum()
    density = peak * total / (total + word_positions[-1] / 200)
    return [
        peak,
        np.log1p(total),
        density,
        len(hits),
        (hit_types % 2).sum(),
        is_quoted.sum(),
    ]


def measure(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute each document's ``FEATURES``, ``n_hits``, ``n_misspelt`` and ``n_quoted``."""
    if not ((model.weights >= 0) & (model.weights < 1)).all():
        raise ValueError("the weights of terms must be at least 0 and under 1")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    column_types = dict.fromkeys(FEATURES, "double") | dict.fromkeys(
        ("n_hits", "n_misspelt", "n_quoted"), "long"
    )

    def measure_batch(batch: pa.RecordBatch) -> Columns:
        local_model = broadcast_model.value
        codes, bounds = _build_lexicon_encoder(
            tuple(term.word for term in local_model.terms),
            local_model.innocent,
            local_model.max_edits,
        )(batch["text"])
        metrics = np.zeros((len(column_types), len(batch)))
        for doc_index in np.unique(
            np.searchsorted(bounds, np.flatnonzero(codes >= _HIT), side="right") - 1
        ):
            metrics[:, doc_index] = _extract_features(
                codes[bounds[doc_index] : bounds[doc_index + 1]], local_model
            )
        return {
            "doc_id": batch["doc_id"],
            **dict(zip(column_types, metrics, strict=True)),
        }

    return map_slices(
        select_texts(docs),
        measure_batch,
        ", ".join(["doc_id long", *map(" ".join, column_types.items())]),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute each document's ``score`` from 0 to 1, with its total, misspelt and quoted hit counts.

    The score depends only on the text, so duplicate rows and rows with a null id are scored like any other.
    A null or empty text scores the same as any text without hits. A word at the same edit distance from
    several terms matches the first of them.
    """
    bias, *feature_weights = model.coefficients
    logit = sum(
        (
            weight * col(name)
            for weight, name in zip(feature_weights, FEATURES, strict=True)
        ),
        lit(bias),
    )
    return (
        measure(docs, model).withColumn("score", 1 / (1 + exp(-logit))).drop(*FEATURES)
    )
