"""Cost queries over AWS line items. Day and month boundaries are in UTC."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_keys,
    posexplode_outer,
    timestamp_seconds,
    try_element_at,
    unix_seconds,
    year,
    zeroifnull,
)

from spendspark.functions.columns import all_of, any_of
from spendspark.functions.dates import (
    SECONDS_PER_HOUR,
    DayRange,
    to_local_date,
    truncate_to_hour,
    truncate_to_month,
)
from spendspark.functions.money import CENT, USD, to_money, safe_ratio, sum_money
from spendspark.functions.text import default_if_empty, null_to_empty
from spendspark.operators.breakdowns import Breakdown, build_key_column_names
from spendspark.operators.grouping import with_row_number, with_group_totals
from spendspark.scratch import materialize

# Record types that offset or refund usage charges and do not count as consumption.
NON_CONSUMPTION_TYPES = ("Refund", "Credit")

# Cost API metric names, mapped to their line item columns.
DEFAULT_METRIC = "UnblendedCost"
COST_METRICS = {
    "UnblendedCost": "unblended_cost",
    "BlendedCost": "blended_cost",
    "AmortizedCost": "amortized_cost",
    "NetUnblendedCost": "net_unblended_cost",
    "NetAmortizedCost": "net_amortized_cost",
}
METRICS = {**COST_METRICS, "UsageQuantity": "usage_quantity"}

DIMENSIONS = (
    "service",
    "usage_type",
    "record_type",
    "region",
    "instance_type",
    "linked_account",
)


def _dimension_column(name: str) -> Column:
    column = name.strip().lower()
    if column not in DIMENSIONS:
        raise ValueError(
            f"unknown dimension {name!r}; use one of {', '.join(DIMENSIONS).upper()}"
        )
    return col(column)


def group_key(key: str) -> Column:
    """Resolve a dimension, ``TAG:<key>`` or ``COST_CATEGORY:<name>`` to a column; missing values become ''."""
    prefix, _, name = key.partition(":")
    map_column = {"TAG": "tags", "COST_CATEGORY": "cost_categories"}.get(
        prefix.strip().upper()
    )
    return null_to_empty(
        try_element_at(map_column, lit(name))
        if map_column and name
        else _dimension_column(key)
    )


@dataclass(frozen=True)
class AwsFilter:
    """Line item filter. Every listed tag and dimension must match one of its allowed values."""

    tags: Mapping[str, Sequence[str]] = field(default_factory=dict)
    dimensions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    include_refunds_and_credits: bool = False

    def condition(self) -> Column:
        """Return a predicate that is true for matching line items."""
        conditions = [
            try_element_at("tags", lit(key)).isin(*values)
            for key, values in self.tags.items()
        ]
        conditions += [
            _dimension_column(name).isin(*values)
            for name, values in self.dimensions.items()
        ]
        if not self.include_refunds_and_credits:
            conditions.append(~col("record_type").isin(*NON_CONSUMPTION_TYPES))
        return all_of(conditions)


CONSUMPTION_FILTER = AwsFilter()
ALL_ITEMS_FILTER = AwsFilter(include_refunds_and_credits=True)


def filter_line_items(
    items: DataFrame,
    window: DayRange | None = None,
    where: AwsFilter = CONSUMPTION_FILTER,
) -> DataFrame:
    """Return the line items that match ``where``, restricted to ``window`` if given."""
    filtered = items.where(where.condition())
    return (
        filtered.where(window.holds_instant("usage_start_time")) if window else filtered
    )


def _usage_month() -> Column:
    return truncate_to_month(to_local_date("usage_start_time")).alias("month_start")


def _currency_unit() -> Column:
    return default_if_empty("currency", USD).alias("unit")


def _period_bounds(granularity: str) -> tuple[Column, Column]:
    """Return expressions for a line item's period start and for the period end, derived from ``period_start``."""
    match granularity.upper():
        case "HOURLY":
            return truncate_to_hour("usage_start_time"), timestamp_seconds(
                unix_seconds("period_start") + SECONDS_PER_HOUR
            )
        case "DAILY":
            return to_local_date("usage_start_time"), date_add("period_start", 1)
        case "MONTHLY":
            return truncate_to_month(to_local_date("usage_start_time")), add_months(
                "period_start", 1
            )
    raise ValueError(
        f"unknown granularity {granularity!r}; use HOURLY, DAILY or MONTHLY"
    )


def cost_breakdown(
    items: DataFrame,
    window: DayRange | None,
    group_by: Sequence[str] = ("SERVICE",),
    granularity: str = "DAILY",
    metric: str = DEFAULT_METRIC,
    where: AwsFilter = CONSUMPTION_FILTER,
) -> Breakdown:
    """Aggregate one metric by period and any number of group keys (see ``group_key``), with ``row_count``.

    Line items with a null metric are excluded, and different units are never summed together.
    """
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; use one of {', '.join(METRICS)}")
    keys = build_key_column_names(group_by)
    key_columns = [group_key(key).alias(name) for name, key in keys.items()]
    start, end = _period_bounds(granularity)
    unit = (
        _currency_unit()
        if metric in COST_METRICS
        else null_to_empty("usage_unit").alias("unit")
    )
    rows = (
        filter_line_items(items, window, where)
        .where(isnotnull(METRICS[metric]))
        .groupBy("org_id", start.alias("period_start"), *key_columns, unit)
        .agg(sum_money(METRICS[metric]).alias("amount"), count("*").alias("row_count"))
        .withColumns({"period_end": end, "gross": col("amount")})
        .select(
            "org_id",
            "period_start",
            "period_end",
            *keys,
            "amount",
            "gross",
            "unit",
            "row_count",
        )
    )
    return Breakdown(rows, keys)


def daily_spend(
    items: DataFrame,
    window: DayRange | None = None,
    metric: str = DEFAULT_METRIC,
    where: AwsFilter = CONSUMPTION_FILTER,
) -> DataFrame:
    """Aggregate one metric by day, service and currency, in the spend table's schema."""
    return cost_breakdown(items, window, metric=metric, where=where).rows.select(
        "org_id",
        lit("aws").alias("provider"),
        col("period_start").alias("spend_date"),
        "service",
        "amount",
        col("unit").alias("currency"),
    )


def daily_consumption(items: DataFrame, window: DayRange | None = None) -> DataFrame:
    """Sum each organisation's daily unblended cost before credits and refunds, regardless of currency."""
    by_day = filter_line_items(items, window).groupBy(
        "org_id", to_local_date("usage_start_time").alias("usage_date")
    )
    return by_day.agg(sum_money("unblended_cost").alias("amount"))


def list_tag_keys(
    items: DataFrame, window: DayRange | None = None, search: str = ""
) -> DataFrame:
    """List each organisation's distinct tag keys that contain ``search``, numbered in sort order."""
    keys = filter_line_items(items, window, ALL_ITEMS_FILTER).select(
        "org_id", explode(map_keys("tags")).alias("tag_key")
    )
    matches = keys.where(col("tag_key").contains(search)).distinct()
    return with_row_number(matches, ["org_id"], ["tag_key"], "list_position")


def list_tag_values(
    items: DataFrame,
    window: DayRange | None = None,
    key: str | None = None,
    search: str = "",
) -> DataFrame:
    """List the distinct tag values that contain ``search``, for one tag key or all keys, numbered in sort order.

    '' is included when some of the organisation's line items do not have the tag.
    """
    tag_columns = ["org_id", "tag_key"]
    entries = filter_line_items(items, window, ALL_ITEMS_FILTER).select(
        "org_id", posexplode_outer("tags").alias("position", "tag_key", "tag_value")
    )
    # Each line item has exactly one first entry, so counting those gives the line item count in the same pass.
    value_counts = materialize(
        entries.groupBy(
            *tag_columns, null_to_empty("tag_value").alias("tag_value")
        ).agg(
            count("*").alias("tagged"),
            count_if(zeroifnull("position") == 0).alias("first"),
        )
    )
    key_counts = value_counts.groupBy(*tag_columns).agg(
        F.sum("tagged").alias("tagged"), F.sum("first").alias("first")
    )
    untagged = (
        with_group_totals(key_counts, ["org_id"], ["tag_key"], {"line_items": "first"})
        .where(col("tagged") < col("line_items"))
        .select(*tag_columns, lit("").alias("tag_value"))
    )
    key_filter = isnotnull("tag_key") if key is None else col("tag_key") == key
    all_values = value_counts.select(*tag_columns, "tag_value").unionByName(untagged)
    matches = all_values.where(
        key_filter & col("tag_value").contains(search)
    ).distinct()
    return with_row_number(matches, tag_columns, ["tag_value"], "list_position")


def chargeback(
    items: DataFrame,
    owners: Mapping[str, str],
    metric: str = "AmortizedCost",
    window: DayRange | None = None,
) -> DataFrame:
    """Compute each owner's monthly cost and share of the total; ``owners`` maps output column names to group keys."""
    breakdown = cost_breakdown(items, window, list(owners.values()), "MONTHLY", metric)
    month_key = ["org_id", "month_start", "unit"]
    costs = breakdown.rows.select(
        "org_id", "period_start", "unit", *breakdown.keys, "amount"
    )
    costs = costs.toDF(*month_key, *owners, "amount")
    return with_group_totals(
        costs, month_key, list(owners), {"month_total": "amount"}
    ).select(*costs.columns, safe_ratio("amount", "month_total").alias("month_share"))


def compare_cost_metrics(items: DataFrame, window: DayRange | None = None) -> DataFrame:
    """Compare all cost metrics per account and month. They diverge where reservations or discounts apply."""
    columns = list(COST_METRICS.values())
    return (
        filter_line_items(items, window)
        .groupBy("org_id", "linked_account", _usage_month(), _currency_unit())
        .agg(
            *(to_money(F.sum(name)).alias(name) for name in columns),
            count_if(any_of(isnull(name) for name in columns)).alias("incomplete_rows"),
        )
        .withColumn("spread", to_money(greatest(*columns) - least(*columns)))
        .withColumn("metrics_agree", col("spread") < CENT)
    )


def credit_coverage(items: DataFrame) -> DataFrame:
    """Compute consumption, credits, refunds and out-of-pocket cost per account and month."""
    account_key = ["org_id", "linked_account", "unit"]
    record_type = col("record_type")
    monthly_totals = items.groupBy(
        "org_id", "linked_account", _currency_unit(), _usage_month()
    ).agg(
        sum_money("unblended_cost", CONSUMPTION_FILTER.condition()).alias(
            "consumption"
        ),
        sum_money("unblended_cost", record_type == "Credit").alias("credits"),
        sum_money("unblended_cost", record_type == "Refund").alias("refunds"),
    )
    ytd_window = Window.partitionBy(*account_key, year("month_start")).orderBy(
        "month_start"
    )
    return monthly_totals.withColumns(
        {
            "out_of_pocket": to_money(
                col("consumption") + col("credits") + col("refunds")
            ),
            "covered_share": safe_ratio(-col("credits"), "consumption"),
            "credits_ytd": to_money(F.sum("credits").over(ytd_window)),
        }
    )
