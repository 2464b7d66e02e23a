"""Helpers for cleaning string columns and parsing numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, length, lit, nullif, translate, when

from spendspark.functions.columns import ColumnLike
from spendspark.schemas import MONEY

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Currency symbols and thousands separators found in exported amounts.
AMOUNT_FORMATTING_CHARS = "$€£, "

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"


def trim_whitespace(text: ColumnLike) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string so that the column can be used as a key."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnLike) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def default_if_empty(text: ColumnLike, default: str) -> Column:
    """Replace null or an empty string with ``default``."""
    return coalesce(empty_to_null(text), lit(default))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with optional sign and exponent as ``MONEY``. Return null if invalid or out of range."""
    decimal_value = text.try_cast(MONEY)
    # Rounding 1e-999999999 as a decimal would allocate a billion digits, so detect tiny values as doubles.
    rounds_to_zero = F.abs(text.try_cast("double")) < 1e-11
    return when(text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), decimal_value).when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}[eE][+-]?\d++\z"),
        when(rounds_to_zero, 0).otherwise(decimal_value),
    )


def parse_accounting_amount(text: Column) -> Column:
    """Parse a trimmed amount in accounting format, such as ``$1,234.50``, or ``(12.50)`` for a negative value."""
    is_parenthesized = text.startswith("(") & text.endswith(")")
    inner = text.substr(lit(2), length(text) - 2)
    return when(
        is_parenthesized, -parse_decimal(translate(inner, AMOUNT_FORMATTING_CHARS, ""))
    ).otherwise(parse_decimal(translate(text, AMOUNT_FORMATTING_CHARS, "")))
