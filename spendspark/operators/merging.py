"""Merge strategies for incoming rows (upsert by key, overwrite by date range) and change statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count_if, lit, raise_error, struct, when

from spendspark.functions.columns import all_of
from spendspark.functions.dates import DayRange, truncate_to_month
from spendspark.functions.money import sum_money
from spendspark.schemas import SERIES_KEY


@dataclass(frozen=True)
class ChangeSet:
    """The rows kept, removed and added by a merge into ``before``."""

    before: DataFrame
    kept: DataFrame
    removed: DataFrame
    added: DataFrame

    @property
    def result(self) -> DataFrame:
        """The rows after the change is applied."""
        return self.kept.unionByName(self.added)


def replace(
    target: DataFrame,
    incoming: DataFrame,
    scope: DataFrame,
    only: Column | None = None,
    compare: Mapping[str, Column] | None = None,
) -> ChangeSet:
    """Replace the target rows that match ``scope`` on all of its columns with ``incoming``.

    Passing the incoming keys as ``scope`` makes this an upsert. Rows for which ``only`` is false are kept
    and bypass the join. ``compare`` maps a ``scope`` column to an expression to join on instead of the
    target column.
    """
    target_keys = {name: col(name) for name in scope.columns} | dict(compare or {})
    scope = scope.toDF(*(f"_scope_{name}" for name in scope.columns))
    in_scope = all_of(
        value == col(f"_scope_{name}") for name, value in target_keys.items()
    )
    candidates = target if only is None else target.where(only)
    unmatched_df = candidates.join(scope, in_scope, "left_anti")
    return ChangeSet(
        before=target,
        kept=(
            unmatched_df
            if only is None
            else unmatched_df.unionByName(target.where(~only))
        ),
        removed=candidates.join(scope, in_scope, "left_semi"),
        added=incoming.select(*target.columns),
    )


def replace_range(
    target: DataFrame,
    incoming: DataFrame,
    scope: DataFrame,
    window: DayRange,
    date_col: str = "spend_date",
    append_outside: bool = False,
) -> ChangeSet:
    """Overwrite ``window`` for every series in ``scope``, including series with no incoming rows.

    This lets per-service rows replace daily totals without double counting. An incoming row outside the
    window would be duplicated on every rerun, so it fails the job unless ``append_outside`` is set.
    """
    if not append_outside:
        error_message = concat(
            col(date_col),
            lit(f" lies outside the window from {window.start} to {window.end}"),
        )
        validated_date = when(window.holds_day(date_col), col(date_col)).otherwise(
            raise_error(error_message)
        )
        incoming = incoming.withColumn(date_col, validated_date)
    return replace(target, incoming, scope, only=window.holds_day(date_col))


def replace_date_ranges(
    target: DataFrame, incoming: DataFrame, date_ranges: DataFrame, date_col: str
) -> ChangeSet:
    """Overwrite the dates from ``first_day`` to ``last_day``, inclusive, for each series in ``date_ranges``."""
    series_cols = [
        name for name in date_ranges.columns if name not in ("first_day", "last_day")
    ]
    date_ranges = date_ranges.toDF(*(f"_span_{name}" for name in date_ranges.columns))
    in_series = all_of(col(name) == col(f"_span_{name}") for name in series_cols)
    in_range = in_series & col(date_col).between(
        col("_span_first_day"), col("_span_last_day")
    )
    unmatched_df, matched_df = (
        target.join(date_ranges, in_range, how) for how in ("left_anti", "left_semi")
    )
    return ChangeSet(target, unmatched_df, matched_df, incoming.select(*target.columns))


def drop_stale_rows(
    incoming: DataFrame,
    applied: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Drop incoming rows that are older, by ``order_by``, than the version already applied for their key."""
    applied_versions = applied.select(*key_cols, struct(*order_by).alias("_applied"))
    is_current = col("_applied").isNull() | (struct(*order_by) >= col("_applied"))
    return (
        incoming.join(applied_versions, list(key_cols), "left")
        .where(is_current)
        .select(*incoming.columns)
    )


def summarize_replacements(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Return the count and total amount of removed and added spend rows per provider and month."""
    is_new = col("is_new")
    changes = removed.withColumn("is_new", lit(False)).unionByName(
        added.withColumn("is_new", lit(True))
    )
    return changes.groupBy(
        *SERIES_KEY, truncate_to_month("spend_date").alias("month_start")
    ).agg(
        count_if(~is_new).alias("removed"),
        count_if(~is_new & (col("service") == "")).alias("day_totals_removed"),
        count_if(is_new).alias("added"),
        sum_money("amount", ~is_new).alias("amount_removed"),
        sum_money("amount", is_new).alias("amount_added"),
    )
