"""Line-level quality filtering: drop non-prose lines, then drop documents that lose too much text as a result.

All rules are row-level Spark expressions, so there is no shuffle and no Python runs on the executors.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from spendspark.functions.columns import any_of, bind_once, make_struct
from spendspark.llm.corpus import (
    restore_document_columns,
    pack_other_columns,
    select_texts,
)

_ASCII_WHITESPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_SENTENCE_MARKS = ".!?:…。！？؟।"
_MENU_SEPARATOR = " [|>»›•·/] "

# Language-independent patterns: short previous/next links with an arrow, bare URLs, and copyright marks with a year.
_NAV_LINK_PATTERN = (
    r"(?:[←‹<] ?\S+(?: \S+){0,2}|\S+(?: \S+){0,2} [→›>]|(?:https?://|www\.)\S+)"
)
_COPYRIGHT_PATTERN = r"(?:©|\(c\)|copyright) ?(?:19|20)\d\d"

# Common menu and button labels in English, German, French and Spanish. Lowercase, matched against the whole line.
MENU_ENTRIES = (
    *(
        "home",
        "menu",
        "search",
        "log in",
        "sign in",
        "sign up",
        "next",
        "previous",
        "read more",
        "share",
    ),
    *(
        "startseite",
        "menü",
        "suche",
        "anmelden",
        "registrieren",
        "weiter",
        "zurück",
        "weiterlesen",
        "teilen",
    ),
    *(
        "accueil",
        "rechercher",
        "se connecter",
        "s'inscrire",
        "suivant",
        "précédent",
        "lire la suite",
        "partager",
    ),
    *(
        "inicio",
        "menú",
        "buscar",
        "iniciar sesión",
        "registrarse",
        "siguiente",
        "anterior",
        "leer más",
        "compartir",
    ),
)

# Lowercase phrases from legal and technical notices in the same languages.
BOILERPLATE_PHRASES = (
    *(
        "all rights reserved",
        "licensed under",
        "released under the",
        "terms of use",
        "privacy policy",
    ),
    *("cookie policy", "uses cookies", "enable javascript", "lorem ipsum"),
    *(
        "alle rechte vorbehalten",
        "lizenziert unter",
        "nutzungsbedingungen",
        "datenschutzerklärung",
    ),
    *("verwendet cookies", "aktivieren sie javascript"),
    *(
        "tous droits réservés",
        "sous licence",
        "conditions d'utilisation",
        "politique de confidentialité",
    ),
    *("utilise des cookies", "activer javascript"),
    *(
        "todos los derechos reservados",
        "bajo licencia",
        "condiciones de uso",
        "política de privacidad",
    ),
    *("utiliza cookies", "activa javascript"),
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level filter settings. The ``*_share`` thresholds are percentages.

    A line is *navigation* if it is one of ``menu_entries``, a URL, or up to three words with an arrow, or if it
    has two or more separators such as ``|`` that make up at least ``separator_share`` of its words. It is
    *boilerplate* if it contains one of ``notices`` or a dated copyright mark and has at most ``notice_words``
    words. It fails the *punctuation* rule if it has no sentence punctuation, or if symbols and double
    exclamation marks exceed ``symbol_share`` of its characters. A line that passes all these rules is
    *repeated* if it duplicates an earlier line.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``repeat_share``
    of its words are in duplicate trigrams. It is also rejected if its failing lines exceed ``lost_share`` of
    its characters. Repeated lines do not count as lost, since the first occurrence is kept.
    """

    menu_entries: tuple[str, ...] = MENU_ENTRIES
    separator_share: int = 20
    notices: tuple[str, ...] = BOILERPLATE_PHRASES
    notice_words: int = 30
    symbol_share: int = 12
    min_words: int = 50
    repeat_share: int = 50
    lost_share: int = 30


def _remove_chars(text: Column, characters: str) -> Column:
    """Remove the given characters. Much faster than ``translate`` or a regex when there are few of them."""
    for character in characters:
        text = replace(text, lit(character), lit(""))
    return text


def _count(text: Column, characters: str) -> Column:
    """Count the occurrences of the given ASCII characters in ``text``."""
    return (octet_length(text) - octet_length(_remove_chars(text, characters))).cast(
        "long"
    )


def _size_as_long(items: Column) -> Column:
    return size(items).cast("long")


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{_ASCII_WHITESPACE}]+"), 0)


def _classify_line(text: Column, rules: QualityRules) -> Column:
    """Return a struct of the line's ``text``, ``words``, ``symbols`` count and first failed rule (``fails``).

    Blank lines pass all rules.
    """

    def apply_rules(line: Column) -> Column:
        n_words = _size_as_long(line["words"])
        lower = line["lower"]
        n_separators = line["separators"]
        is_menu_list = (n_separators >= 2) & (
            100 * n_separators >= rules.separator_share * n_words
        )
        is_menu_entry = btrim(lower, lit(_ASCII_WHITESPACE + _SENTENCE_MARKS)).isin(
            *rules.menu_entries
        )
        is_nav_link = (n_words <= 4) & btrim(lower, lit(_ASCII_WHITESPACE)).rlike(
            rf"\A{_NAV_LINK_PATTERN}\z"
        )
        has_notice = any_of(
            lower.contains(notice) for notice in rules.notices
        ) | lower.rlike(_COPYRIGHT_PATTERN)
        is_boilerplate = (n_words <= rules.notice_words) & has_notice
        n_exclamation_chars = octet_length(text) - octet_length(
            replace(text, lit("!!"), lit(""))
        )
        is_symbol_heavy = 100 * (
            line["symbols"] + n_exclamation_chars
        ) > rules.symbol_share * length(text).cast("long")
        failed_rule = (
            when(n_words == 0, None)
            .when(is_menu_list | is_menu_entry | is_nav_link, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(
                is_symbol_heavy | ~text.rlike(f"[{re.escape(_SENTENCE_MARKS)}]"),
                "punctuation",
            )
        )
        return make_struct(
            text=text, words=line["words"], symbols=line["symbols"], fails=failed_rule
        )

    n_separators = regexp_count(text, lit(_MENU_SEPARATOR)).cast("long")
    features = make_struct(
        words=_words(text),
        lower=F.lower(text),
        separators=n_separators,
        symbols=_count(text, _SYMBOLS),
    )
    return bind_once(features, apply_rules)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicates adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        def has_duplicate(trigram: Column, index: Column) -> Column:
            return any_of(
                trigram["text"] == get(trigrams, index + step)["text"]
                for step in (-1, 1)
            )

        spans = transform(
            F.filter(trigrams, has_duplicate)["first"],
            lambda start: array(start, start + 1, start + 2),
        )
        return _size_as_long(array_distinct(flatten(spans)))

    def build_trigram(word: Column, index: Column) -> Column:
        return make_struct(
            text=concat_ws(" ", word, get(words, index + 1), get(words, index + 2)),
            first=index,
        )

    return bind_once(
        sort_array(
            transform(
                F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram
            )
        ),
        count_covered_words,
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)


def _deduplicate_lines(texts: Column) -> Column:
    """Deduplicate non-blank lines, keeping the first occurrence and preserving order."""

    def keep_first_occurrences(sorted_lines: Column) -> Column:
        def should_keep(line: Column, index: Column) -> Column:
            is_blank = btrim(line["text"], lit(_ASCII_WHITESPACE)) == ""
            return is_blank | ~line["text"].eqNullSafe(
                get(sorted_lines, index - 1)["text"]
            )

        deduplicated = transform(
            F.filter(sorted_lines, should_keep),
            lambda line: make_struct(place=line["place"], text=line["text"]),
        )
        return sort_array(deduplicated)["text"]

    return bind_once(
        sort_array(
            transform(texts, lambda text, index: make_struct(text=text, place=index))
        ),
        keep_first_occurrences,
    )


def _compute_metrics(lines: Column) -> Column:
    non_blank_lines = F.filter(lines, lambda line: size(line["words"]) > 0)["text"]
    passing_lines = F.filter(lines, lambda line: line["fails"].isNull())["text"]
    failing_lines = F.filter(lines, lambda line: line["fails"].isNotNull())["text"]

    def count_failures(rule: str) -> Column:
        return _size_as_long(F.filter(lines, lambda line: line["fails"] == rule))

    prose_lines = F.filter(
        lines, lambda line: (size(line["words"]) > 0) & line["fails"].isNull()
    )["text"]
    return make_struct(
        n_words=_array_sum(transform(lines, lambda line: size(line["words"]))),
        word_chars=length("text") - _count(col("text"), _ASCII_WHITESPACE),
        n_symbols=_array_sum(lines["symbols"]),
        n_dup_lines=_size_as_long(non_blank_lines)
        - _size_as_long(array_distinct(non_blank_lines)),
        n_repeat_words=bind_once(flatten(lines["words"]), _count_repeated_words),
        **{f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES},
        n_repeated_lines=_size_as_long(prose_lines)
        - _size_as_long(array_distinct(prose_lines)),
        lost_chars=_array_sum(transform(failing_lines, lambda text: length(text))),
        clean_text=array_join(_deduplicate_lines(passing_lines), "\n"),
    )


def _assess_texts(texts: DataFrame, rules: QualityRules) -> DataFrame:
    lines = transform(split("text", "\n"), lambda text: _classify_line(text, rules))
    # Spark does not push filters into a generator, so metrics are computed once per document regardless of later filters.
    metrics_df = texts.select(
        "*", inline_outer(transform(array(lines), _compute_metrics))
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.repeat_share * n_words
    )
    exceeds_loss_limit = 100 * col("lost_chars") > rules.lost_share * length(
        "text"
    ).cast("long")
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_loss_limit}
    ).drop("text")


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag, and ``clean_text`` with failing lines removed.

    Words are split on ASCII whitespace. These metrics are computed before cleaning: ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words``. An empty or null text gets zero counts and fails the base rules.
    Rows are evaluated independently, including duplicates and rows with a null id. A percentage exactly at
    its limit passes.
    """
    return _assess_texts(select_texts(docs), rules)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their original columns, cleaned text and its ``n_chars``."""
    valid_df = _assess_texts(select_texts(docs, pack_other_columns()), rules).where(
        "kept"
    )
    return restore_document_columns(
        valid_df.withColumnRenamed("clean_text", "text"), docs, recount=True
    )
