"""Helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    named_struct,
    sort_array,
    transform,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def make_struct(**fields: ColumnLike) -> Column:
    """Build a struct whose field names are the keyword names."""
    return named_struct(
        *(arg for name, value in fields.items() for arg in (lit(name), value))
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced, even in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def collect_ordered_list(value: ColumnLike, order_by: ColumnLike) -> Column:
    """Collect a group's values into an array sorted by ``order_by``. Use only for groups of bounded size."""
    return sort_array(collect_list(make_struct(position=order_by, value=value)))[
        "value"
    ]
