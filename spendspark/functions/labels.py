"""GCP label helpers. Labels are kept as arrays of key-value structs because a row may have duplicate keys."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_position, col, get, lit

from spendspark.functions.columns import make_struct

# Billing export column for each label source, and short aliases for the sources.
LABEL_SOURCES = {
    "labels": "labels",
    "system_labels": "system_labels",
    "project_labels": "project.labels",
}
SOURCE_ALIASES = {
    "resource": "labels",
    "system": "system_labels",
    "project": "project_labels",
}

# Regex for valid label keys.
LABEL_KEY_PATTERN = r"[A-Za-z0-9_.\-/]{1,128}"

# Resource label that identifies the CI job that created the resource.
JOB_LABEL = "ci_job"


def resolve_label_source(source: str) -> str:
    """Resolve a label source or alias to its canonical name."""
    normalized = source.strip().lower()
    name = SOURCE_ALIASES.get(normalized, normalized)
    if name not in LABEL_SOURCES:
        raise ValueError(
            f"unknown label source {source!r}; use one of {', '.join(LABEL_SOURCES)}"
        )
    return name


def get_labels(source: str) -> Column:
    """Return the billing export's label array column for ``source``."""
    return col(LABEL_SOURCES[resolve_label_source(source)])


def validate_label_key(key: str) -> str:
    """Return ``key`` if it is a valid label key, otherwise raise ``ValueError``."""
    if not re.fullmatch(LABEL_KEY_PATTERN, key):
        raise ValueError(
            f"a label key is 1 to 128 ASCII letters, digits or _ . - /, not {key!r}"
        )
    return key


def label_value(key: str, source: str = "labels") -> Column:
    """Return the value of a row's first label with ``key``, or null if there is none."""
    labels = get_labels(source)
    position = array_position(labels["key"], validate_label_key(key)).cast("int")
    return get(labels["value"], position - 1)


def has_label(key: str, value: str | None = None, source: str = "labels") -> Column:
    """Check whether a row has a label that matches ``key`` and, if given, ``value``."""
    labels = get_labels(source)
    if value is None:
        return array_contains(labels["key"], validate_label_key(key))
    return array_contains(
        labels, make_struct(key=lit(validate_label_key(key)), value=lit(value))
    )
