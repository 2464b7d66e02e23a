"""Strict JSON parsing that detects malformed input, for which ``from_json`` alone would return partial results."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    is_variant_null,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)

from spendspark.functions.columns import ColumnLike

_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_strict_json(text: ColumnLike, data_type: str) -> Column:
    """Parse ``text`` into the ``value`` field of a struct. Check the result with ``is_valid_json``.

    Spark stops reading after the first JSON value. To reject trailing content, the text must parse both as the
    first field of an object and as the only element of an array. Text with trailing content cannot do both.
    """
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    wrapped_json = when(
        is_single_value, concat(lit('{"value":'), text, lit(',"closed":true}'))
    )
    return from_json(
        wrapped_json, f"value {data_type}, closed boolean, damage string", _OPTIONS
    )


def is_valid_json(parsed: Column) -> Column:
    """Check whether the parsed text was a single JSON value matching the expected schema, or JSON ``null``."""
    return parsed["closed"].isNotNull() & parsed["damage"].isNull()


def string_value(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def number_value(variant: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type`` if it is a JSON number within range, otherwise return null."""
    return when(
        ~schema_of_variant(variant).isin("STRING", "BOOLEAN"),
        variant.try_cast(data_type),
    )


def optional_string(variant: Column) -> Column:
    """Like ``string_value``, but a missing value becomes '', so null always indicates a type mismatch."""
    return when(_is_null_variant(variant), "").otherwise(string_value(variant))


def optional_number(
    variant: Column, data_type: str, default: Column | int = 0
) -> Column:
    """Like ``number_value``, but a missing value becomes ``default``, so null always indicates a type mismatch."""
    return when(_is_null_variant(variant), default).otherwise(
        number_value(variant, data_type)
    )


def _is_null_variant(variant: Column) -> Column:
    return variant.isNull() | is_variant_null(variant)
