"""Skew-resistant ranking, totals and top-N per group.

A plain window function sorts each group in a single task. That is fine when the calendar bounds the
group size; use these helpers for unbounded groups, such as an organisation's services, projects or
label values. Group keys must not be null.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from spendspark.functions.columns import ColumnLike, all_of
from spendspark.functions.money import to_money, sum_money
from spendspark.scratch import materialize

# Maximum number of tasks a group is spread across in ``with_group_totals``. Must be a power of two.
NUM_SALTS = 1024

# Groups with more rows than this are treated as skewed and are not processed in a single task.
CROWDED_ROWS = 20_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    threshold: int = CROWDED_ROWS,
    row_weight: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of non-skewed groups and the rows of skewed groups.

    A group is skewed if its row count, or its sum of ``row_weight`` if given, exceeds ``threshold``.
    Non-skewed rows can be shuffled once by ``group_cols`` and processed within partitions, while skewed
    groups stay distributed. Measuring group sizes takes an extra scan of ``df``. Group keys may be null.
    """
    group_sizes = df.groupBy(*group_cols).agg(
        (count("*") if row_weight is None else F.sum(row_weight)).alias("_size")
    )
    skewed_keys = materialize(
        group_sizes.where(col("_size") > threshold)
        .drop("_size")
        .toDF(*(f"_of_{name}" for name in group_cols))
    )
    if skewed_keys.isEmpty():
        return df, df.limit(0)
    join_condition = all_of(
        col(name).eqNullSafe(col(f"_of_{name}")) for name in group_cols
    )
    return df.join(skewed_keys, join_condition, "left_anti"), df.join(
        skewed_keys, join_condition, "left_semi"
    )


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. The other columns break ties, so retries are deterministic."""
    tiebreak_cols = [
        name for name in df.columns if name not in key_cols and name not in order_by
    ]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(*order_by, *tiebreak_cols)).alias("_row")
    )
    return latest_df.select(
        *(name if name in key_cols else f"_row.{name}" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's top ``limit`` rows, numbered in ``rank_col``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    rank_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank_col``.

    Range partitioning splits large groups into ordered partitions. Each partition is numbered
    independently, then offset by the size of the preceding ones. The partitions are materialized first
    because their bounds are sampled and must be identical for counting and for numbering.

    Range partitioning cannot split identical rows, so pre-aggregate duplicates and pass their count
    column as ``count_col``. Each row then gets the number of its last duplicate.
    """
    partition_key = [*group_cols, "_slice"]
    weight = col(count_col) if count_col else lit(1)
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_sizes = partitioned_df.groupBy(*partition_key).agg(
        F.sum(weight).alias("_size")
    )
    cumulative_size = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_sizes.select(
        *partition_key, (cumulative_size - col("_size")).alias("_offset")
    )
    running_window = (
        Window.partitionBy(*partition_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_number = col("_offset") + F.sum(weight).over(running_window)
    return partitioned_df.join(offsets, partition_key).select(
        *df.columns, row_number.cast("int").alias(rank_col)
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnLike],
    aggregates: Mapping[str, tuple[Callable[[ColumnLike], Column], ColumnLike]],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group; null for the group's first row.

    ``aggregates`` maps each output column to ``sum``, ``min`` or ``max`` and its argument. Groups are
    range-partitioned as in ``with_row_number``. Group keys may be null, and ``group_cols`` may be empty.
    """
    partition_key = struct(*group_cols, "_slice").alias("_piece")
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partial_aggs = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *(fn(value).alias(name) for name, (fn, value) in aggregates.items())
    )
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = partial_aggs.select(
        partition_key,
        *(
            fn(name).over(preceding_partitions).alias(name)
            for name, (fn, _) in aggregates.items()
        ),
    )
    preceding_rows = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    merge_fns = {
        F.sum: lambda left, right: coalesce(left + right, left, right),
        F.min: least,
        F.max: greatest,
    }
    merged_cols = [
        merge_fns[fn](col(name), fn(value).over(preceding_rows)).alias(name)
        for name, (fn, value) in aggregates.items()
    ]
    return (
        partitioned_df.select("*", partition_key)
        .join(prefix_aggs, "_piece")
        .select(*df.columns, *merged_cols)
    )


def with_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    totals: Mapping[str, ColumnLike],
    agg_fn: Callable[[ColumnLike], Column] = F.sum,
) -> DataFrame:
    """Add the group-level sum of each expression in ``totals`` to every row.

    ``salt_cols`` are columns that distinguish rows within a group; their hash is used as the salt.
    ``agg_fn`` can be any aggregate that can be reapplied to its own partial results, such as ``max``.
    ``df`` is read twice. Spark reuses its last shuffle only if both reads need the same columns, so
    materialize it otherwise.
    """
    salted_key = [*group_cols, "_salt"]
    salted_df = df.withColumn(
        "_salt", xxhash64(*group_cols, *salt_cols).bitwiseAND(NUM_SALTS - 1)
    )
    partial_totals = salted_df.groupBy(*salted_key).agg(
        *(agg_fn(value).alias(name) for name, value in totals.items())
    )
    group_window = Window.partitionBy(*group_cols)
    group_totals = partial_totals.select(
        *salted_key, *(agg_fn(name).over(group_window).alias(name) for name in totals)
    )
    return salted_df.join(group_totals, salted_key).select(*df.columns, *totals)


def top_n_with_other(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    measures: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return each group's top ``limit`` items by cost, plus an "other" row that sums the remainder.

    ``df`` has one row per group and ``item_col``. Items are ranked by the first of ``measures``, then by
    name. The result adds ``position`` and ``folded``, the number of items in the "other" row (0 in all
    remaining rows). The "other" row has a null name and is computed as the group total minus the top
    items, so no single task has to process the long tail.
    """
    measure_sums = [sum_money(measure).alias(measure) for measure in measures]
    # Groups with more than ``limit`` items get an extra total row, which sorts first so the top-N filter keeps it.
    group_totals = df.groupBy(*group_cols).agg(
        (count("*") - limit).alias("folded"), *measure_sums
    )
    candidates = union_all(
        [df.withColumn("folded", lit(0)), group_totals.where(col("folded") > 0)]
    )
    ranked_df = top_n_per_group(
        candidates,
        group_cols,
        [desc("folded"), desc(measures[0]), item_col],
        limit + 1,
        "_place",
    )

    is_total = col("folded") > 0
    group_window = Window.partitionBy(*group_cols)
    position = when(is_total, limit + 1).otherwise(
        col("_place") - count_if(is_total).over(group_window)
    )

    def build_measure_col(measure: str) -> Column:
        remainder = F.sum(when(is_total, col(measure)).otherwise(-col(measure))).over(
            group_window
        )
        return (
            when(is_total, to_money(remainder)).otherwise(col(measure)).alias(measure)
        )

    return ranked_df.select(
        *group_cols,
        position.cast("int").alias("position"),
        item_col,
        "folded",
        *map(build_measure_col, measures),
    )
