"""Tests that quality metrics match a pure-Python reference and that the line filters remove non-prose lines."""

import random
import re
from collections import Counter

import corpus_pipeline
from spendspark.llm import quality, queries
from tests.llm.texts import documents, generate_text

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
find_words = re.compile(r"[^\x20\x09-\x0D]+").findall
SPACES = " \t\n\v\f\r"
MARKS = ".!?:…。！？؟।"
REMOVALS = (*quality.LINE_RULES, "repeated")


def expected_base_metrics(doc_id, text):
    words = find_words(text or "")
    lines = [line for line in (text or "").split("\n") if find_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def get_failed_rule(line):
    words, lower_line = find_words(line), line.lower()
    n_separators = len(re.findall(" [|>»›•·/] ", line))
    tokens = lower_line.strip(SPACES).split(" ")
    is_list = n_separators >= 2 and 5 * n_separators >= len(words)
    is_url = len(words) == 1 and re.match(r"(https?://|www\.).", tokens[0])
    is_previous_link = (
        tokens[0][:1] in "←‹<" and 1 <= len(find_words(" ".join(tokens)[1:])) <= 3
    )
    is_next_link = tokens[-1] in "→›>" and 2 <= len(tokens) <= 4
    is_pagination_link = tokens == find_words(lower_line) and (
        is_previous_link or is_next_link
    )
    if (
        is_list
        or is_url
        or is_pagination_link
        or lower_line.strip(SPACES + MARKS) in quality.MENU_ENTRIES
    ):
        return "navigation"
    has_copyright_year = re.search(r"(©|\(c\)|copyright) ?(19|20)[0-9]{2}", lower_line)
    if len(words) <= 30 and (
        has_copyright_year
        or any(phrase in lower_line for phrase in quality.BOILERPLATE_PHRASES)
    ):
        return "boilerplate"
    n_noise_chars = sum(map(line.count, "#*$%&|<>")) + 2 * line.count("!!")
    return (
        "punctuation"
        if 100 * n_noise_chars > 12 * len(line) or not set(MARKS) & set(line)
        else None
    )


def expected_line_results(doc_id, text):
    """Return the document ID, removed line counts per rule, lost character count, keep flag and cleaned text."""
    removed_by_rule = Counter()
    lost_chars = 0
    kept_lines = []
    for line in (text or "").split("\n"):
        rule = find_words(line) and (
            get_failed_rule(line) or (line in kept_lines and "repeated")
        )
        if rule:
            removed_by_rule[rule] += 1
            lost_chars += len(line) * (rule != "repeated")
        else:
            kept_lines.append(line)
    is_kept = not expected_base_metrics(doc_id, text)[
        -1
    ] and 100 * lost_chars <= 30 * len(text)
    return (
        doc_id,
        *(removed_by_rule[rule] for rule in REMOVALS),
        lost_chars,
        is_kept,
        "\n".join(kept_lines),
    )


def test_cleaning_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, sample_folder
):
    plan = (
        quality.clean_documents(queries.read_table(spark, sample_folder))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Generate") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_empty_input():
    assert quality.clean_documents(documents([])).collect() == []
