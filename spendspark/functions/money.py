"""Exact monetary arithmetic. Sums use decimals or integer micros; only ratios and projections use doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

from spendspark.functions.columns import ColumnLike, as_column
from spendspark.schemas import MONEY

USD = "USD"
CENT = Decimal("0.01")


def to_money(value: ColumnLike) -> Column:
    """Cast ``value`` to ``MONEY``, the decimal type of stored amounts."""
    return as_column(value).cast(MONEY)


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows that match ``where``, returning 0 if there are none."""
    return coalesce(
        F.sum(value if where is None else when(where, as_column(value))), lit(0)
    )


def sum_money(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum decimal amounts with ``total`` and cast the result to ``MONEY``."""
    return to_money(total(value, where))


def to_micros(value: ColumnLike) -> Column:
    """Convert a double with up to six decimal places to integer micros (millionths), treating null as 0.

    Summing micros is exact and more than twice as fast as summing decimals, for totals up to nine trillion.
    """
    return coalesce(rint(as_column(value) * 1e6).cast("bigint"), lit(0))


def from_micros(value: ColumnLike) -> Column:
    """Convert integer micros to ``MONEY``."""
    return to_money(as_column(value) * lit(Decimal("0.000001")))


def sum_micros(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum integer micros with ``total`` and convert the result to ``MONEY``."""
    return from_micros(total(value, where))


def round_to_four_places(value: ColumnLike) -> Column:
    """Round an amount half away from zero to four decimal places, the precision of workload costs."""
    return to_money(F.round(value, 4))


def as_double(value: ColumnLike) -> Column:
    """Cast ``value`` to double for use in a ratio or projection."""
    return as_column(value).cast("double")


def safe_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    return when(
        as_column(denominator) > 0, as_double(numerator) / as_double(denominator)
    )


def is_usd(currency: ColumnLike) -> Column:
    """Check whether amounts in ``currency`` can be added to a USD total. An empty string is treated as USD."""
    return as_column(currency).isin(USD, "")
