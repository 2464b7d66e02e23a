"""Cost aggregations over the GCP billing export."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from spendspark.functions.columns import all_of
from spendspark.functions.dates import UTC, DayRange, to_local_date, truncate_to_month
from spendspark.functions.labels import (
    JOB_LABEL,
    has_label,
    label_value,
    resolve_label_source,
)
from spendspark.functions.money import (
    USD,
    from_micros,
    safe_ratio,
    sum_micros,
    to_micros,
    total,
)
from spendspark.functions.text import null_to_empty
from spendspark.operators.breakdowns import Breakdown, build_key_column_names
from spendspark.operators.grouping import top_n_per_group
from spendspark.schemas import SPEND_COLUMNS

# GCP billing days follow Pacific Time.
BILLING_ZONE = "America/Los_Angeles"

# Non-usage cost types.
EXCLUDED_COST_TYPES = ("tax", "adjustment")

# Credit types that discount usage. Promotions and free tiers are excluded: they pay for usage but don't lower its price.
COMMITTED_USE_CREDITS = (
    "FEE_UTILIZATION_OFFSET",
    "COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE",
    "COMMITTED_USAGE_DISCOUNT",
)
OTHER_SAVINGS_CREDITS = ("SUSTAINED_USAGE_DISCOUNT", "DISCOUNT", "SUBSCRIPTION_BENEFIT")

# Export columns required to price a charge, and the export field for each non-label group key.
PRICING_COLUMNS = ("org_id", "usage_start_time", "cost", "cost_type", "credits")
DIMENSIONS = {
    "project": "project.id",
    "service": "service.description",
    "sku": "sku.description",
    "region": "location.region",
}


@dataclass(frozen=True)
class GcpFilter:
    """Filter on export rows by label, project list and project LIKE pattern. Criteria that are set are ANDed."""

    label_key: str | None = None
    label_value: str | None = None
    label_source: str = "labels"
    projects: Sequence[str] = ()
    project_like: str | None = None

    def __post_init__(self) -> None:
        resolve_label_source(self.label_source)
        if self.label_value is not None and not self.label_key:
            raise ValueError("a label value needs a label key")

    def condition(self) -> Column:
        """Return a predicate that is true for rows matching the filter."""
        conditions = []
        if self.label_key:
            conditions.append(
                has_label(self.label_key, self.label_value, self.label_source)
            )
        if self.projects:
            conditions.append(col("project.id").isin(*self.projects))
        if self.project_like:
            conditions.append(col("project.id").like(self.project_like))
        return all_of(conditions)


ALL_ROWS_FILTER = GcpFilter()


def billing_day(timestamp_col: str = "usage_start_time") -> Column:
    """Return the Pacific Time date of a timestamp column, by default the usage start time."""
    return to_local_date(timestamp_col, BILLING_ZONE)


def group_key(key: str, job_label: str = JOB_LABEL) -> Column:
    """Return the column for ``project``, ``service``, ``sku``, ``region``, ``job`` or ``label:<key>``; '' if null."""
    key_type, _, label = key.strip().partition(":")
    key_type = key_type.lower()
    if key_type == "label":
        return null_to_empty(label_value(label))
    if label or key_type not in (*DIMENSIONS, "job"):
        raise ValueError(
            f"unknown group key {key!r}; use {', '.join(DIMENSIONS)}, job or label:<key>"
        )
    return null_to_empty(
        label_value(job_label) if key_type == "job" else DIMENSIONS[key_type]
    )


def _is_usage() -> Column:
    return ~col("cost_type").isin(*EXCLUDED_COST_TYPES)


def _credit_micros(credit: Column, credit_types: Sequence[str]) -> Column:
    return when(
        credit["type"].isin(*credit_types), to_micros(credit["amount"])
    ).otherwise(0)


def net_cost(export: DataFrame) -> DataFrame:
    """Return each usage charge with its billing day, list cost, committed-use credits, other savings and net cost."""

    def sum_credits(credit_types: Sequence[str]) -> Column:
        zero = lit(0).cast("bigint")
        credit_total = aggregate(
            "credits",
            zero,
            lambda acc, credit: acc + _credit_micros(credit, credit_types),
        )
        return coalesce(credit_total, zero)

    priced_df = export.where(_is_usage()).withColumns(
        {
            "listed": to_micros("cost"),
            "committed": sum_credits(COMMITTED_USE_CREDITS),
            "savings": sum_credits(OTHER_SAVINGS_CREDITS),
        }
    )
    return priced_df.select(
        "org_id",
        "usage_start_time",
        billing_day().alias("usage_date"),
        col("project.id").alias("project_id"),
        col("service.description").alias("service"),
        col("sku.description").alias("sku"),
        from_micros("listed").alias("gross"),
        from_micros("committed").alias("committed_credits"),
        from_micros("savings").alias("other_savings"),
        from_micros(col("listed") + col("committed") + col("savings")).alias("net"),
    )


def explode_cost_lines(export: DataFrame) -> DataFrame:
    """Explode usage charges into rows with additive ``gross_micros``, ``net_micros`` and ``charge_count``.

    Each charge yields one row per credit, or a single row if it has none. Only the first row carries
    the charge's cost and count. Unlike aggregating over each row's credits array, this keeps the scan
    and the aggregation in a single whole-stage codegen stage.
    """
    is_first = coalesce("credit_index", lit(0)) == 0
    gross = when(is_first, to_micros("cost")).otherwise(0)
    exploded_df = export.where(_is_usage()).select(
        "*", posexplode_outer("credits").alias("credit_index", "credit")
    )
    return exploded_df.withColumns(
        {
            "usage_date": billing_day(),
            "charge_count": is_first.cast("int"),
            "gross_micros": gross,
            "net_micros": gross
            + _credit_micros(
                col("credit"), COMMITTED_USE_CREDITS + OTHER_SAVINGS_CREDITS
            ),
        }
    )


def dated_cost_lines(
    export: DataFrame, window: DayRange | None = None, zone: str = BILLING_ZONE
) -> DataFrame:
    """Apply ``explode_cost_lines`` to rows with a usage time, limited to ``window`` (dates in ``zone``) if given."""
    time_filter = (
        window.holds_instant("usage_start_time", zone)
        if window
        else isnotnull("usage_start_time")
    )
    return explode_cost_lines(export.where(time_filter))


def daily_spend(
    export: DataFrame, window: DayRange | None = None, zone: str = BILLING_ZONE
) -> DataFrame:
    """Aggregate net cost by billing day and service, in the spend table's schema."""
    return (
        dated_cost_lines(export, window, zone)
        .groupBy(
            "org_id",
            col("usage_date").alias("spend_date"),
            group_key("service").alias("service"),
        )
        .agg(sum_micros("net_micros").alias("amount"))
        .withColumns({"provider": lit("gcp"), "currency": lit(USD)})
        .select(*SPEND_COLUMNS)
    )


def daily_consumption(export: DataFrame, window: DayRange | None = None) -> DataFrame:
    """Aggregate net cost by organisation and billing day."""
    return (
        dated_cost_lines(export, window)
        .groupBy("org_id", "usage_date")
        .agg(sum_micros("net_micros").alias("amount"))
    )


def cost_breakdown(
    export: DataFrame,
    window: DayRange | None,
    group_by: Sequence[str] = ("service",),
    where: GcpFilter = ALL_ROWS_FILTER,
    job_label: str = JOB_LABEL,
    zone: str = UTC,
) -> Breakdown:
    """Aggregate net and list cost by billing day and any number of group keys (see ``group_key``).

    The window boundaries are at midnight in ``zone``. With UTC, the window includes the evening of the
    preceding billing day; pass ``BILLING_ZONE`` for whole billing days.
    """
    key_cols = build_key_column_names(group_by)
    breakdown_df = (
        dated_cost_lines(export.where(where.condition()), window, zone)
        .groupBy(
            "org_id",
            "usage_date",
            *(group_key(key, job_label).alias(name) for name, key in key_cols.items()),
        )
        .agg(
            sum_micros("net_micros").alias("amount"),
            sum_micros("gross_micros").alias("gross"),
        )
        .select(
            "org_id",
            col("usage_date").alias("period_start"),
            date_add("usage_date", 1).alias("period_end"),
            *key_cols,
            "amount",
            "gross",
            lit(USD).alias("unit"),
        )
    )
    return Breakdown(breakdown_df, key_cols)


def filtered_service_costs(
    export: DataFrame, filters: Mapping[str, GcpFilter]
) -> DataFrame:
    """Aggregate cost by named filter and service in one scan. A charge counts towards every filter it matches."""
    matched_filters = array(
        *(when(where.condition(), name) for name, where in filters.items())
    )
    return (
        explode_cost_lines(
            export.withColumn("filter_name", explode(matched_filters)).where(
                isnotnull("filter_name")
            )
        )
        .groupBy("org_id", "filter_name", group_key("service").alias("service"))
        .agg(
            sum_micros("net_micros").alias("net"),
            sum_micros("gross_micros").alias("gross"),
            F.sum("charge_count").alias("row_count"),
        )
    )


def monthly_statement(export: DataFrame, window: DayRange | None = None) -> DataFrame:
    """Return list cost, committed-use credits, other savings, subtotal and discount rate per month and service."""
    return (
        dated_cost_lines(export, window)
        .groupBy(
            "org_id",
            truncate_to_month("usage_date").alias("month_start"),
            group_key("service").alias("service"),
        )
        .agg(
            sum_micros("gross_micros").alias("cost"),
            sum_micros(_credit_micros(col("credit"), COMMITTED_USE_CREDITS)).alias(
                "committed_credits"
            ),
            sum_micros(_credit_micros(col("credit"), OTHER_SAVINGS_CREDITS)).alias(
                "other_savings"
            ),
            sum_micros("net_micros").alias("subtotal"),
        )
        .withColumn(
            "discount_rate",
            zeroifnull(safe_ratio(col("cost") - col("subtotal"), "cost")),
        )
    )


def top_cost_movers(export: DataFrame, limit: int = 10) -> DataFrame:
    """Return the (project, service) pairs with the largest net cost change between consecutive billed months."""
    month_key = ["org_id", "month_start"]
    item_key = ["project_id", "service"]
    monthly_costs = (
        dated_cost_lines(export)
        .groupBy(
            "org_id",
            truncate_to_month("usage_date").alias("billed_month"),
            group_key("project").alias("project_id"),
            group_key("service").alias("service"),
        )
        .agg(F.sum("net_micros").alias("micros"))
    )
    # Duplicate each total into the following month to detect added and removed pairs without a self-join.
    is_current = col("months_later") == 0
    changes = (
        monthly_costs.withColumn("months_later", explode(lit([0, 1])))
        .groupBy(
            "org_id",
            add_months("billed_month", "months_later").alias("month_start"),
            *item_key,
        )
        .agg(
            F.sum(when(is_current, col("micros"))).alias("own"),
            F.sum(when(~is_current, col("micros"))).alias("last"),
        )
        .withColumns({"net": zeroifnull("own"), "previous_net": zeroifnull("last")})
        .withColumn("net_change", col("net") - col("previous_net"))
    )
    comparable_months = (
        changes.groupBy(*month_key)
        .agg(
            total("net_change").alias("month_change"),
            least(count("own"), count("last")).alias("fewest_pairs"),
        )
        .where(col("fewest_pairs") > 0)
    )
    nonzero_changes = changes.where(col("net_change") != 0)
    movers = top_n_per_group(
        nonzero_changes,
        month_key,
        [F.abs("net_change").desc(), *item_key],
        limit,
        "change_rank",
    )
    amount_cols = [
        from_micros(name).alias(name)
        for name in ("previous_net", "net", "net_change", "month_change")
    ]
    return movers.join(comparable_months, month_key).select(
        *month_key, "change_rank", *item_key, *amount_cols
    )
