"""Compaction and summaries of workload rows. Amounts are summed exactly, then rounded to four decimal places."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sort_array,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from spendspark.functions.columns import (
    ColumnLike,
    as_column,
    collect_ordered_list,
    make_struct,
)
from spendspark.functions.dates import format_month, truncate_to_month
from spendspark.functions.money import round_to_four_places, safe_ratio, sum_money
from spendspark.functions.text import default_if_empty, null_to_empty
from spendspark.operators.grouping import (
    CROWDED_ROWS,
    top_n_with_other,
    with_row_number,
    split_skewed_groups,
    union_all,
    with_group_totals,
)
from spendspark.operators.workload_views import VIEWS, View
from spendspark.schemas import GROUP_DAY_KEY, GROUP_KEY, VIEW_KEY, WORKLOAD_KEY
from spendspark.scratch import materialize

# Display names for a missing group, a missing item and the sum of items outside the top N.
UNLABELLED = "(unlabelled)"
NO_ITEM = "(none)"
OTHER = "Other"

MAX_ITEMS_PER_DAY = 8
TOP_ITEMS_LIMIT = 12

# Smallest amount that does not round to 0 at four decimal places.
MIN_AMOUNT = Decimal("0.00005")

# Cost up to this percentage of the peak is attributed to resources left over from a run.
RESIDUAL_COST_PERCENT = 5

# Savings up to this many thousandths of the list price are too small to report.
NEGLIGIBLE_SAVING_PER_MILLE = 5


def list_price() -> Column:
    """Return the gross cost, falling back to net cost for legacy rows stored without one."""
    return coalesce("gross", "cost")


def exceeds_residual_cost(cost: ColumnLike, peak: ColumnLike) -> Column:
    """Return whether ``cost`` exceeds ``RESIDUAL_COST_PERCENT`` percent of ``peak``."""
    return as_column(cost) * 100 > greatest(peak, lit(0)) * RESIDUAL_COST_PERCENT


def normalize_workloads(rows: DataFrame) -> DataFrame:
    """Convert workload rows to their published form: fill in the gross cost and round to four decimal places."""
    return rows.select(
        *WORKLOAD_KEY,
        round_to_four_places("cost").alias("cost"),
        round_to_four_places(list_price()).alias("gross"),
    )


def sum_costs(rows: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Sum the exact net and gross cost, grouped by ``keys``."""
    return rows.groupBy(*keys).agg(
        sum_money("cost").alias("cost"), sum_money(list_price()).alias("gross")
    )


def _group_name() -> Column:
    return default_if_empty("group_name", UNLABELLED).alias("group_name")


def aggregate_and_compact(rows: DataFrame, top_n: int = MAX_ITEMS_PER_DAY) -> DataFrame:
    """Sum rows that share a workload key, then apply ``compact_items``."""
    return compact_items(sum_costs(rows, *WORKLOAD_KEY), top_n)


def compact_items(items: DataFrame, top_n: int = MAX_ITEMS_PER_DAY) -> DataFrame:
    """Keep the top items by cost per day and group, and sum the rest as ``Other``. ``top_n <= 0`` keeps all items.

    Totals are preserved up to rounding. Rows whose net and gross cost both round to zero are dropped.
    """
    is_nonzero = greatest(F.abs("cost"), F.abs("gross")) >= MIN_AMOUNT
    items = items.where(is_nonzero)
    if top_n > 0:
        items = top_n_with_other(
            items, GROUP_DAY_KEY, "item", ["cost", "gross"], top_n
        ).where(is_nonzero)
    return items.select(
        *GROUP_DAY_KEY,
        coalesce("item", lit(OTHER)).alias("item"),
        isnull("item").alias("is_tail"),
        round_to_four_places("cost").alias("cost"),
        round_to_four_places("gross").alias("gross"),
    )


def monthly_summaries(rows: DataFrame) -> DataFrame:
    """Pre-aggregate each month for the workload documents: each group's exact cost per day and per item.

    Per-day rows have a null ``item``, and per-item rows are dated the first of the month. ``row_count`` is the
    number of source rows in either case. Summaries never span months, so unchanged months need no recomputation.

    The result is range-partitioned by view and month, so it can be written partitioned by them without another shuffle.
    """
    month_key = ["view_name", "month_start", "org_id", "group_name"]
    day_grain = make_struct(usage_date="usage_date", item=lit(None).cast("string"))
    item_grain = make_struct(usage_date="month_start", item=null_to_empty("item"))

    def aggregate_grains(df: DataFrame) -> DataFrame:
        # Avoid grouping sets, which would make Spark lose track of the existing partitioning.
        exploded = df.select(
            *month_key, "cost", "gross", inline(array(day_grain, item_grain))
        )
        # Aggregating a string column forces sort-based aggregation: one sort instead of two hash tables.
        return exploded.groupBy(
            *month_key, "usage_date", col("item").alias("_item")
        ).agg(
            F.max("item").alias("item"),
            sum_money("cost").alias("cost"),
            sum_money(list_price()).alias("gross"),
            count("*").alias("row_count"),
        )

    unskewed, skewed = split_skewed_groups(
        rows.withColumn("month_start", truncate_to_month("usage_date")), month_key
    )
    # Each task sorts two copies of every row, then the aggregates on write, so size it at a third of a shuffle partition.
    max_partitions = 3 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_partitioned = unskewed.repartitionByRange(
        min(rows.count() // CROWDED_ROWS + 1, max_partitions), *month_key
    )
    summaries = aggregate_grains(range_partitioned), aggregate_grains(skewed).hint(
        "rebalance", "view_name", "month_start"
    )
    return union_all(summaries).select(*WORKLOAD_KEY, "cost", "gross", "row_count")


def daily_view_costs(rows: DataFrame) -> DataFrame:
    """Return each view's net cost per day, excluding days that round to zero."""
    daily_costs = rows.groupBy(*VIEW_KEY, "usage_date").agg(
        round_to_four_places(F.sum("cost")).alias("cost")
    )
    return daily_costs.where(col("cost") != 0)


def rollup(rows: DataFrame) -> DataFrame:
    """Aggregate each view at five grains: ``total``, ranked ``group``, ``month``, ``day`` and ``group_day``.

    The two daily grains report net cost only and exclude days that round to zero.
    """
    group = "group_name"
    month = "month_start"
    day = "usage_date"
    daily_group_costs = sum_costs(rows, *VIEW_KEY, _group_name(), day).withColumn(
        month, truncate_to_month(day)
    )
    grouping_sets = [
        [*VIEW_KEY, *columns] for columns in ([], [group], [month], [day], [group, day])
    ]
    totals = daily_group_costs.groupingSets(
        grouping_sets, *VIEW_KEY, group, month, day
    ).agg(
        round_to_four_places(F.sum("cost")).alias("cost"),
        round_to_four_places(F.sum("gross")).alias("gross"),
    )
    grain = (
        when(isnotnull(day), when(isnotnull(group), "group_day").otherwise("day"))
        .when(isnotnull(group), "group")
        .when(isnotnull(month), "month")
        .otherwise("total")
    )
    summary = materialize(
        totals.where(isnull(day) | (col("cost") != 0)).select(
            *VIEW_KEY,
            grain.alias("grain"),
            null_to_empty(group).alias(group),
            coalesce(col(day).cast("string"), format_month(month), lit("")).alias(
                "period_label"
            ),
            "cost",
            when(isnull(day), col("gross")).alias("gross"),
        )
    )
    is_group = col("grain") == "group"
    return union_all([rank_groups(summary.where(is_group)), summary.where(~is_group)])


def _daily_series() -> Column:
    """Collect the days with non-zero cost into a date-ordered array of ``(period, cost)`` structs."""
    cost = round_to_four_places("cost")
    return sort_array(
        collect_list(when(cost != 0, make_struct(period="usage_date", cost=cost)))
    )


def group_summary(rows: DataFrame) -> DataFrame:
    """Return one row per group with its total cost, ``daily`` series and cost per active day.

    For a periodic job, the cost per active day is the cost of one run.
    """
    daily_costs = sum_costs(rows, *VIEW_KEY, _group_name(), "usage_date")
    with_peak = daily_costs.withColumn(
        "peak", F.max(round_to_four_places("cost")).over(Window.partitionBy(*GROUP_KEY))
    )
    groups = with_peak.groupBy(*GROUP_KEY).agg(
        round_to_four_places(F.sum("cost")).alias("cost"),
        round_to_four_places(F.sum("gross")).alias("gross"),
        _daily_series().alias("daily"),
        greatest(F.max("peak"), lit(0)).alias("peak_day_cost"),
        count_if(exceeds_residual_cost(round_to_four_places("cost"), "peak"))
        .cast("int")
        .alias("active_days"),
    )
    return groups.withColumn(
        "cost_per_active_day",
        zeroifnull(round_to_four_places(try_divide("cost", "active_days"))),
    )


def cost_per_run(rows: DataFrame) -> DataFrame:
    """Return the ``group_summary`` columns that describe the cost of one run."""
    return group_summary(rows).drop("gross", "daily")


def rank_groups(groups: DataFrame) -> DataFrame:
    """Add ``group_rank``, which ranks each view's groups by descending cost."""
    return with_row_number(groups, VIEW_KEY, [desc("cost"), "group_name"], "group_rank")


def view_summary(rows: DataFrame) -> DataFrame:
    """Return one row per view with its date range, total cost, and ``daily`` and ``monthly`` series."""
    monthly_costs = (
        sum_costs(rows, *VIEW_KEY, "usage_date")
        .repartition(*VIEW_KEY)
        .groupBy(*VIEW_KEY, format_month("usage_date").alias("month"))
        .agg(
            F.min("usage_date").alias("first_date"),
            F.max("usage_date").alias("last_date"),
            F.sum("cost").alias("cost"),
            F.sum("gross").alias("gross"),
            _daily_series().alias("daily"),
        )
    )
    month_struct = make_struct(
        period="month",
        cost=round_to_four_places("cost"),
        gross=round_to_four_places("gross"),
    )
    return monthly_costs.groupBy(*VIEW_KEY).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        round_to_four_places(F.sum("cost")).alias("cost"),
        round_to_four_places(F.sum("gross")).alias("gross"),
        flatten(collect_ordered_list("daily", "month")).alias("daily"),
        collect_ordered_list(month_struct, "month").alias("monthly"),
    )


def top_items(rows: DataFrame, top_n: int = TOP_ITEMS_LIMIT) -> DataFrame:
    """Return the top items by cost at the ``group`` and ``view`` grains, with the rest summed as ``Other``.

    ``top_n <= 0`` returns all items. Shares are relative to the sum of the positive costs in each ranking.
    """
    partition_cols = [*VIEW_KEY, "grain", "group_name"]
    item_costs = sum_costs(
        rows, *VIEW_KEY, _group_name(), default_if_empty("item", NO_ITEM).alias("item")
    )
    stacked_grains = stack(lit(2), lit("group"), "group_name", lit("view"), lit(""))
    items = (
        item_costs.select(
            *VIEW_KEY, stacked_grains.alias("grain", "group_name"), "item", "cost"
        )
        .groupBy(*partition_cols, "item")
        .agg(sum_money("cost").alias("cost"))
    )
    positive_cost = when(round_to_four_places("cost") > 0, round_to_four_places("cost"))
    if top_n > 0:
        ranked = top_n_with_other(items, partition_cols, "item", ["cost"], top_n)
        ranked = ranked.withColumn(
            "list_total", F.sum(positive_cost).over(Window.partitionBy(*partition_cols))
        )
    else:
        ranked = with_row_number(
            items, partition_cols, [desc("cost"), "item"], "position"
        )
        ranked = with_group_totals(
            ranked, partition_cols, ["item"], {"list_total": positive_cost}
        )
    return ranked.select(
        *partition_cols,
        col("position").alias("item_rank"),
        coalesce("item", lit(OTHER)).alias("item"),
        isnull("item").alias("is_tail"),
        round_to_four_places("cost").alias("cost"),
        (100 * safe_ratio(positive_cost, "list_total")).alias("share_pct"),
    )


def org_summary(rows: DataFrame, views: Sequence[View] = VIEWS) -> DataFrame:
    """Return each organisation's date range and total cost. The total excludes views that overlap another."""
    totals = rows.groupBy(*VIEW_KEY).agg(
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
        round_to_four_places(F.sum("cost")).alias("cost"),
    )
    is_overlapping = col("view_name").isin(
        [view.name for view in views if view.overlaps]
    )
    return totals.groupBy("org_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count("*").cast("int").alias("view_count"),
        sum_money("cost", ~is_overlapping).alias("headline_cost"),
    )


def discount_savings(
    rows: DataFrame, prefixes: Mapping[str, str], num_months: int = 12
) -> DataFrame:
    """Pivot net cost, list cost and savings by view for the latest months, followed by an all-time total row.

    ``prefixes`` maps each view to the prefix of its three output columns.
    """
    view_rows = rows.where(col("view_name").isin(*prefixes))
    monthly_costs = sum_costs(
        view_rows, *VIEW_KEY, truncate_to_month("usage_date").alias("month_start")
    ).repartition("org_id")
    agg_exprs = []
    for view, prefix in prefixes.items():
        cost = round_to_four_places(F.sum(when(col("view_name") == view, col("cost"))))
        gross = round_to_four_places(
            F.sum(when(col("view_name") == view, col("gross")))
        )
        exceeds_threshold = (gross - cost) * 1000 > gross * NEGLIGIBLE_SAVING_PER_MILLE
        saving = when(exceeds_threshold, 1 - safe_ratio(cost, gross))
        agg_exprs += [
            cost.alias(f"{prefix}_cost"),
            gross.alias(f"{prefix}_gross"),
            saving.alias(f"{prefix}_saving"),
        ]
    pivoted = (
        monthly_costs.withColumn(
            "month_label", explode(array(format_month("month_start"), lit("Total")))
        )
        .groupBy("org_id", "month_label")
        .agg(*agg_exprs)
    )
    is_total = col("month_label") == "Total"
    recency_window = Window.partitionBy("org_id").orderBy(is_total, desc("month_label"))
    position = least(row_number().over(recency_window), lit(num_months + 1)).alias(
        "list_position"
    )
    ranked = pivoted.select("org_id", "month_label", position, *pivoted.columns[2:])
    return ranked.where(is_total | (col("list_position") <= num_months))
