"""Tests that misspelt abuse is flagged and quoted abuse is not. All insults here are synthetic test data."""

import math
import random

import pytest

from spendspark.llm import queries, toxicity, toxicity_training
from spendspark.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from spendspark.llm.toxicity import Term, ToxicityModel
from tests.building import table
from tests.llm.texts import documents, make_edge_case_rows, generate_text

MODEL = ToxicityModel(
    (Term("nitwit"), Term("blockhead")), innocent=frozenset({"blockheat"})
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def tag_quoted_words(text):
    """Yield ``(word, is_quoted)`` for each word. Assumes that words and punctuation are separated by whitespace."""
    for line in text.lower().split("\n"):
        segments = line.removeprefix(">").split('"')
        for index, segment in enumerate(segments):
            is_quoted = line.startswith(">") or (
                index % 2 == 1 and index < len(segments) - 1
            )
            yield from ((word, is_quoted) for word in segment.split())


def reference_score(text, model):
    words = list(tag_quoted_words(text))
    strengths = {}
    n_misspelt = 0
    n_quoted = 0
    for position, (word, is_quoted) in enumerate(words):
        edits, term = min(
            ((edit_distance(word, term.word), term) for term in model.terms),
            key=lambda candidate: candidate[0],
        )
        if word in model.innocent or edits > allowed_edits(term.word, model.max_edits):
            continue
        context = {
            context_word
            for context_word, _ in words[
                max(position - model.window, 0) : position + model.window + 1
            ]
        }
        strength = term.misspelt_weight if edits else term.weight
        strength = (
            1 - (1 - strength) ** 2
            if context & toxicity.SECOND_PERSON_WORDS
            else strength
        )
        strength *= model.reported_factor if context & toxicity.REPORTING_WORDS else 1
        strengths[position] = strength * (model.quoted_factor if is_quoted else 1)
        n_misspelt = n_misspelt + (edits > 0)
        n_quoted = n_quoted + is_quoted
    windows = (
        [
            value
            for position, value in strengths.items()
            if abs(position - hit) <= model.window
        ]
        for hit in strengths
    )
    peak = max(
        (1 - math.prod(1 - value for value in window) for window in windows), default=0
    )
    total = sum(value**2 for value in strengths.values())
    features = (
        1,
        peak,
        math.log1p(total),
        total and peak * total / (total + len(words) / 200),
    )
    logit = sum(
        coefficient * feature
        for coefficient, feature in zip(model.coefficients, features, strict=True)
    )
    return len(strengths), n_misspelt, n_quoted, 1 / (1 + math.exp(-logit))


def get_flagged_texts(texts, model):
    scores = toxicity.score(documents(list(enumerate(texts))), model).collect()
    return sorted(
        texts[row.doc_id] for row in scores if row.score >= queries.TOXICITY_THRESHOLD
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_fuzzy_lexicon_matches_nearest_term(max_edits):
    rng = random.Random(max_edits)
    terms, words = (
        ["".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(n)]
        for n in (25, 500)
    )
    lexicon = FuzzyLexicon(terms, max_edits)
    for word in words:
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        candidates = [
            (edits, index)
            for edits, index in distances
            if edits <= allowed_edits(terms[index], max_edits)
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def test_flags_abuse_but_not_quotations():
    abusive = [
        "What a NITWIT.",
        "You n1twit!",
        "you bl*ckhead",
        'A "fine" nitwit, "really"',
        'An open " nitwit\n"',
    ]
    abusive += [f"{generate_text(1, 30_000)} you nitwitt", "> Hello\nNitwit."]
    benign = [
        "He said “nitwit” and left.",
        '"Blockhead" is an old word.',
        "> nitwit\nPlease be kind.",
        "blockheat",
    ]
    assert get_flagged_texts(abusive + benign, MODEL) == sorted(abusive)


def test_edge_case_rows_get_baseline_score():
    scores = toxicity.score(documents(make_edge_case_rows()), MODEL).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 < row.score == scores[0].score < 0.1 for row in scores
    )


def test_fit_learns_terms_and_ignores_words_from_near_duplicate_documents():
    def make_text(doc_id):
        if doc_id < 30:
            return f"A blockhead sells zebras, offer {doc_id}."
        return f"{generate_text(doc_id, 20)} {'nitwit' if doc_id < 60 else 'nitwig' * (doc_id % 50 == 0)} {generate_text(-doc_id, 9)}"

    docs_df = documents(
        [(doc_id, make_text(doc_id)) for doc_id in range(400)] + make_edge_case_rows()
    )
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(400)] + [
        (None, 1),
        (900, None),
        (31, 0),
        (-5, 0),
    ]
    model = toxicity_training.fit(docs_df, table("doc_id long, toxic int", labels))
    assert [term.word for term in model.terms] == ["nitwit"] and model.innocent == {
        "nitwig"
    }
    assert get_flagged_texts(
        ["Such a nittwit.", "Zebras.", "A nitwig.", 'The word "nitwit".'], model
    ) == ["Such a nittwit."]


def test_empty_inputs():
    model = toxicity_training.fit(documents([]), table("doc_id long, toxic int", []))
    assert (
        model == ToxicityModel()
        and toxicity.score(documents([]), model).collect() == []
    )


def test_query_recall_and_accuracy_on_held_out_documents(spark, sample_folder):
    held_out_df = queries.toxicity_scores(spark, sample_folder).where("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, sample_folder, "labels"), "doc_id"
    ).collect()
    true_positives, false_negatives = (
        sum(row.toxic == 1 and row.predicted == prediction for row in rows)
        for prediction in (1, 0)
    )
    assert true_positives > 3 * false_negatives and sum(
        row.toxic == row.predicted for row in rows
    ) > 0.92 * len(rows)
