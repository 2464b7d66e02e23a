"""Learn a toxicity lexicon and calibrate its scores from labelled documents."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    xxhash64,
)

from spendspark.llm.corpus import Batches, Columns, map_batches, select_texts
from spendspark.llm.fuzzy_lexicon import FuzzyLexicon
from spendspark.llm.toxicity import FEATURES, WORD_PATTERN, Term, ToxicityModel, measure
from spendspark.scratch import materialize, scratch_scope

# Minimum log-likelihood ratio of a term's toxic document rate against the base rate.
_MIN_EVIDENCE = 8.0

# Prior precision of a term's misspellings, and the prior's strength as a pseudo-count of documents.
_MISSPELT_TRUST, _TRUST_DOCUMENTS = 0.8, 2

# Strength of the L2 regularization towards the model's initial coefficients.
_L2_PENALTY = 0.5


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` distinct texts with their ``toxic`` label, and assign each a new ``doc_id``."""
    valid_labels_df = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    any_toxic = F.max("toxic").alias("toxic")
    sampled_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(any_toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts_df = (
        select_texts(docs)
        .join(broadcast(sampled_df), "doc_id")
        .groupBy("text")
        .agg(any_toxic)
    )
    return materialize(texts_df.withColumn("doc_id", monotonically_increasing_id()))


def _count_words_by_label(examples_df: DataFrame) -> DataFrame:
    """Return each word's document frequency in ``clean`` documents and its ``support`` in toxic ones.

    Support is the toxic document frequency, capped at the number of distinct preceding words in those
    documents. The cap keeps the rare words of a heavily duplicated toxic document out of the lexicon.
    """
    words_df = examples_df.select(
        "toxic", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")
    )
    doc_freqs = words_df.select(
        "toxic", explode(array_distinct("words")).alias("word")
    ).groupBy("word")
    doc_freqs = doc_freqs.agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
    )
    bigrams = arrays_zip(
        col("words").alias("word"), array_prepend("words", "").alias("previous")
    )
    context_counts_df = (
        words_df.where("toxic")
        .select(inline(bigrams))
        .dropna()
        .distinct()
        .groupBy("word")
        .count()
    )
    support = least("toxic", "count").alias("support")
    return materialize(
        doc_freqs.join(context_counts_df, "word", "left").select(
            "word", "clean", support
        )
    )


def _terms(counts_df: DataFrame, base_rate: float) -> list[Term]:
    """Select words that occur mostly in toxic documents and significantly above the base rate, strongest evidence first."""
    support, clean = col("support"), col("clean")
    toxic_rate = support / (support + clean)
    clean_log_ratio = coalesce(clean * log((1 - toxic_rate) / (1 - base_rate)), lit(0))
    scored_df = counts_df.where(support > clean).withColumn(
        "evidence", support * log(toxic_rate / base_rate) + clean_log_ratio
    )
    selected_df = scored_df.where(
        (col("evidence") >= _MIN_EVIDENCE)
        & (support * (1 - base_rate) > clean * base_rate)
    )
    selected_df = selected_df.orderBy(desc("evidence"), "word")
    return [
        Term(*row)
        for row in selected_df.select("word", support / (support + clean + 1)).collect()
    ]


def _fit_misspellings(model: ToxicityModel, counts_df: DataFrame) -> ToxicityModel:
    """Allowlist fuzzy matches that are legitimate words, and estimate each term's misspelt weight from the rest."""

    def find_fuzzy_matches(batches: Batches) -> Iterator[Columns]:
        lexicon = FuzzyLexicon([term.word for term in model.terms], model.max_edits)
        for batch in batches:
            matches = [lexicon.match(word) for word in batch["word"].to_pylist()]
            fuzzy_indices = [
                index for index, match in enumerate(matches) if match and match[0]
            ]
            yield batch.take(np.array(fuzzy_indices, int)).to_pydict() | {
                "term": [matches[index][1] for index in fuzzy_indices]
            }

    matches_df = materialize(
        map_batches(
            counts_df,
            find_fuzzy_matches,
            "word string, clean long, support long, term int",
        )
    )
    is_benign = (col("clean") > 1) & (col("clean") > col("support"))
    benign_rows = matches_df.where(is_benign).select("word").collect()
    counts_by_term = {
        term: sums
        for term, *sums in matches_df.where(~is_benign)
        .groupBy("term")
        .sum("support", "clean")
        .collect()
    }

    def update_misspelt_weight(term_index: int, term: Term) -> Term:
        support, clean = counts_by_term.get(term_index, (0, 0))
        precision = (support + _MISSPELT_TRUST * _TRUST_DOCUMENTS) / (
            support + clean + _TRUST_DOCUMENTS
        )
        return term._replace(misspelt_weight=term.weight * precision)

    terms = tuple(
        update_misspelt_weight(term_index, term)
        for term_index, term in enumerate(model.terms)
    )
    return replace(
        model,
        terms=terms,
        innocent=model.innocent | {row["word"] for row in benign_rows},
    )


def _fit_coefficients(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Fit the logistic regression coefficients using Newton's method with step halving."""
    table = (
        measure(examples_df, model)
        .join(examples_df.select("doc_id", "toxic"), "doc_id")
        .groupBy("toxic", *FEATURES)
    )
    table = (
        table.count()
        .toArrow()
        .sort_by([(name, "ascending") for name in ("toxic", *FEATURES)])
    )
    inputs = np.column_stack([np.ones(len(table)), *(table[name] for name in FEATURES)])
    labels = table["toxic"].to_numpy()
    sample_weights = table["count"].to_numpy()
    prior = np.array(model.coefficients)

    def loss(coefficients: np.ndarray) -> float:
        logits = inputs @ coefficients
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + _L2_PENALTY / 2 * ((coefficients - prior) ** 2).sum()
        )

    coefficients = prior
    for _ in range(30):
        probs = np.exp(-np.logaddexp(0, -inputs @ coefficients))
        gradient = inputs.T @ (sample_weights * (probs - labels)) + _L2_PENALTY * (
            coefficients - prior
        )
        hessian = (
            inputs.T * sample_weights * probs * (1 - probs)
        ) @ inputs + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=loss
        )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel = ToxicityModel(),
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Return ``initial_model`` with terms and coefficients learnt from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Trains on at most ``max_examples`` labelled documents, sampled by a hash of their id, and keeps every term
    and allowlisted word that the sample supports. Label rows with a null are ignored, and a document or text
    with conflicting labels counts as toxic. Returns ``initial_model`` unchanged unless both classes are present.
    """
    with scratch_scope(docs.sparkSession):
        examples_df = _sample_training_examples(docs, labels, max_examples)
        base_rate = examples_df.agg(avg(col("toxic").cast("int"))).first()[0]
        if base_rate in (None, 0, 1):
            return initial_model
        counts_df = _count_words_by_label(examples_df)
        existing_words = {term.word for term in initial_model.terms}
        new_terms = [
            term
            for term in _terms(counts_df, base_rate)
            if term.word not in existing_words
        ]
        model = _fit_misspellings(
            replace(initial_model, terms=(*initial_model.terms, *new_terms)), counts_df
        )
        return _fit_coefficients(model, examples_df)
