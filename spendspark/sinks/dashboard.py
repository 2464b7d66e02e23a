"""Write and read the nested JSON document that backs each organisation's spend dashboard."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    size,
    transform,
    try_element_at,
    when,
)

from spendspark.concurrency import side_by_side
from spendspark.functions.columns import collect_ordered_list, make_struct
from spendspark.functions.dates import (
    DayRange,
    format_month,
    truncate_to_month,
    week_end,
)
from spendspark.functions.money import as_double, to_money
from spendspark.functions.text import empty_to_null
from spendspark.operators.budgets import join_budgets
from spendspark.operators.grouping import union_all
from spendspark.operators.metrics import (
    provider_metrics_from_monthly,
    portfolio_aggregates,
    aggregate_monthly_service_spend,
)
from spendspark.operators.series import weekly_series, monthly_forecast_array
from spendspark.operators.services import service_totals
from spendspark.schemas import SERIES_KEY, SNAPSHOT_KEY
from spendspark.scratch import materialize
from spendspark.sinks.exports import generation_stamp
from spendspark.sinks.plain_files import (
    JSON_DOCUMENT,
    empty_list,
    json_text,
    open_object,
    opening_list,
    read_documents,
    write_edition,
)
from spendspark.sources.json_pieces import (
    explode_list,
    first_given,
    last_given,
    length_so_far,
)

DASHBOARD_FILE = "dashboard.json"

# The subset of the document schema that ``read_dashboards`` reads.
_PROVIDERS_SCHEMA = """array<struct<
    provider: string, ytd: double, budget: struct<budgetAlert: boolean>, series: array<struct<cumulative: double>>,
    weeklySeries: array<struct<weekEnd: date>>, topServices: array<struct<service: string, ytd: double>>>>"""
_SNAPSHOTS_SCHEMA = f"array<struct<label: string, providers: {_PROVIDERS_SCHEMA}, totals: struct<ytd: double, alertCount: int>>>"
_DOCUMENT_SCHEMA = f"generatedAt string, asOf date, providers {_PROVIDERS_SCHEMA}, snapshots {_SNAPSHOTS_SCHEMA}"

# Sort position of a JSON fragment within its snapshot or provider.
_OPENING, _INSIDE, _CLOSING = range(3)

# JSON field name to source column mappings for the provider, budget and total metrics.
PROVIDER_FIELDS = {
    "lastMonthAvgDaily": "last_month_avg_daily",
    "monthlySpend": "monthly_spend",
    "monthlyProjected": "monthly_projected",
    "yearlyBasedOnThisMonth": "yearly_based_on_this_month",
    "ytd": "ytd",
    "burnRate31Dec": "burn_rate_31_dec",
    "dailyAvgOverOneYear": "daily_avg_over_one_year",
    "currentMonthAvgDaily": "current_month_avg_daily",
    "dailyRate": "daily_rate",
}
BUDGET_FIELDS = {
    "annualBudget": "annual_budget",
    "alertThreshold": "alert_threshold",
    "projectedYearTotal": "projected_year_total",
    "budgetUtilization": "budget_utilization",
    "monthsUntilBudgetExhausted": "months_until_budget_exhausted",
    "remaining": "remaining",
    "daysUntilBudgetExhausted": "days_until_budget_exhausted",
}
TOTAL_FIELDS = {
    "monthlySpend": "monthly_spend",
    "ytd": "ytd",
    "burnRate31Dec": "burn_rate_31_dec",
    "projectedYearTotal": "projected_year_total",
    "annualBudget": "annual_budget",
}


def _numbers(fields: Mapping[str, str]) -> dict[str, Column]:
    return {name: as_double(column) for name, column in fields.items()}


def _true_or_null(condition: Column) -> Column:
    """Return true if ``condition`` holds, otherwise null so that the field is omitted from the JSON."""
    return when(condition, True)


def _build_month_point(point: Column) -> Column:
    return make_struct(
        month=point["month_no"],
        monthly=point["amount"],
        cumulative=point["cumulative"],
        forecast=_true_or_null(point["is_forecast"]),
    )


def _aggregate_by_week_and_month(spend: DataFrame, as_of: date) -> DataFrame:
    """Sum YTD spend by week and month, dated to the start of their overlap. The weekly series needs no finer grain."""
    period_start = greatest(
        truncate_to_month("spend_date"), date_sub(week_end("spend_date"), 6)
    ).alias("spend_date")
    ytd_df = spend.where(DayRange.year_to_date(as_of).holds_day("spend_date"))
    return ytd_df.groupBy(*SERIES_KEY, period_start).agg(
        F.sum("amount").alias("amount")
    )


def _serialize_weeks(series: DataFrame, as_of: date) -> DataFrame:
    """Serialize each provider's ``weeks`` to JSON, with the ``first`` and ``last`` snapshot date that includes each.

    A completed week is identical in all later snapshots, so it is serialized and shuffled only once.
    """
    week_json = json_text(
        make_struct(weekEnd="week_end", weekly="amount", cumulative="cumulative")
    )
    week = make_struct(first=least("week_end", "as_of"), last="as_of", text=week_json)
    deduplicated_df = series.where(
        (col("as_of") == as_of) | (col("as_of") < col("week_end"))
    )
    return deduplicated_df.groupBy(*SERIES_KEY).agg(
        collect_ordered_list(week, "week_end").alias("weeks")
    )


def _build_provider_json_prefix() -> Column:
    """Build a provider's JSON object without the closing brace, so that its services can be appended."""
    budget = make_struct(
        **_numbers(BUDGET_FIELDS),
        budgetAlert="budget_alert",
        budgetExhaustedDate="budget_exhausted_date",
        status="status",
    )
    metrics = make_struct(
        provider="provider",
        asOf="as_of",
        currency="currency",
        **_numbers(PROVIDER_FIELDS),
        daysElapsedInMonth="days_elapsed_in_month",
        daysInCurrentMonth="days_in_month",
        daysRemainingInYear="days_remaining_in_year",
        partialMonth="partial_month",
        budget=when(isnotnull("annual_budget"), budget),
        series=transform(monthly_forecast_array(), _build_month_point),
    )
    snapshot_weeks = F.filter(
        "weeks", lambda week: col("as_of").between(week["first"], week["last"])
    )
    weekly_json = concat(
        lit('"weeklySeries":['),
        empty_to_null(concat_ws(",", snapshot_weeks["text"])),
        lit("]"),
    )
    return concat_ws(
        ",",
        open_object(metrics),
        weekly_json,
        when(col("monthly_billed"), '"weeklyDerived":true'),
    )


def _build_fragment(
    text: Column, snapshot_position: int, provider_position: int | None = None
) -> Column:
    """Pair ``text`` with its sort key within a snapshot: by provider, then by service cost descending."""
    provider_order = lit(0) if provider_position is None else col("sort_order")
    cost, service = (
        (-col("ytd"), col("service"))
        if provider_position == _INSIDE
        else (lit(0), lit(""))
    )
    sort_fields = {
        "part": lit(snapshot_position),
        "provider": provider_order,
        "step": lit(provider_position or 0),
    }
    return make_struct(
        order=make_struct(**sort_fields, cost=to_money(cost), service=service),
        text=text,
    )


def _explode_fragments(rows: DataFrame, as_of: date, *fragments: Column) -> DataFrame:
    """Explode each row into its non-null fragments. Those for ``as_of`` are repeated at the document's top level."""
    is_top = explode(
        when(col("as_of") == as_of, lit([True, False])).otherwise(lit([False]))
    )
    exploded_df = rows.withColumn("is_top", is_top).select(
        "org_id", "as_of", "is_top", inline(array(*fragments))
    )
    sort_key = make_struct(is_nested=~col("is_top"), as_of="as_of", order="order")
    return exploded_df.select(
        "org_id",
        lit(DASHBOARD_FILE).alias("file_path"),
        sort_key.alias("place"),
        "text",
    ).dropna()


def write_dashboards(
    spend: DataFrame,
    budgets: DataFrame,
    providers: DataFrame,
    as_of: date,
    generated_at: datetime,
    site: str,
) -> None:
    """Write one document per organisation, with current provider metrics and totals plus a snapshot per month to date.

    Each service is a separate fragment, so a document can list any number of services. An organisation that
    was published before but no longer has any spend gets a document with no providers.
    """
    monthly_df, week_month_df = side_by_side(
        spend.sparkSession,
        lambda: materialize(aggregate_monthly_service_spend(spend, as_of)),
        lambda: materialize(_aggregate_by_week_and_month(spend, as_of)),
    )
    metrics_df = provider_metrics_from_monthly(
        monthly_df, providers, as_of, snapshots=True
    )
    budget_metrics_df, weeks_df = side_by_side(
        spend.sparkSession,
        lambda: materialize(join_budgets(metrics_df, budgets, as_of)),
        lambda: materialize(
            _serialize_weeks(
                weekly_series(week_month_df, providers, as_of, snapshots=True), as_of
            )
        ),
    )

    aggs = portfolio_aggregates()
    is_top = col("is_top")
    totals = make_struct(
        **{name: as_double(aggs[metric]) for name, metric in TOTAL_FIELDS.items()},
        alertCount=aggs["alert_count"],
    )
    header = {
        "org_id": "org_id",
        "generatedAt": generation_stamp(generated_at),
        "asOf": lit(as_of),
    }
    root_prefix = opening_list(make_struct(**header), "providers")
    snapshot_prefix = opening_list(
        make_struct(label=format_month("as_of"), asOf="as_of"), "providers"
    )
    suffix = concat(
        lit('],"totals":'),
        json_text("totals"),
        when(is_top, ',"snapshots":[').otherwise("}"),
    )
    snapshots_df = _explode_fragments(
        budget_metrics_df.groupBy("org_id", "as_of").agg(totals.alias("totals")),
        as_of,
        _build_fragment(when(is_top, root_prefix).otherwise(snapshot_prefix), _OPENING),
        _build_fragment(suffix, _CLOSING),
    )

    has_services = size("monthly_actuals") > 0
    entry_prefix = concat(
        "entry", when(has_services, ',"topServices":[').otherwise("}")
    )
    # Force a sort-merge join: the weekly JSON compresses so well that Spark may underestimate it and broadcast it.
    entries_df = _explode_fragments(
        budget_metrics_df.join(weeks_df.hint("merge"), SERIES_KEY, "left").withColumn(
            "entry", _build_provider_json_prefix()
        ),
        as_of,
        _build_fragment(entry_prefix, _INSIDE, _OPENING),
        _build_fragment(when(has_services, "]}"), _INSIDE, _CLOSING),
    )

    services_df = service_totals(
        monthly_df.withColumnRenamed("month_start", "spend_date"),
        providers,
        as_of,
        snapshots=True,
    )
    service_json = json_text(
        make_struct(
            service="service", ytd=as_double("ytd"), month=as_double("monthly_spend")
        )
    )
    services_df = _explode_fragments(
        services_df.join(providers, "provider"),
        as_of,
        _build_fragment(service_json, _INSIDE, _INSIDE),
    )
    zero_totals = make_struct(
        **dict.fromkeys(TOTAL_FIELDS, lit(0.0)), alertCount=lit(0)
    )
    empty_document = json_text(
        make_struct(
            **header, providers=empty_list(), totals=zero_totals, snapshots=empty_list()
        )
    )
    write_edition(
        union_all([snapshots_df, entries_df, services_df]),
        site,
        JSON_DOCUMENT,
        DASHBOARD_FILE,
        empty_document,
    )


def read_dashboards(spark: SparkSession, site: str) -> DataFrame:
    """Read the main fields of the published documents. Large documents are split into multiple chunks."""
    return read_documents(spark, site, DASHBOARD_FILE, _DOCUMENT_SCHEMA)


def summarize_dashboards(pieces: DataFrame) -> DataFrame:
    """Flatten published documents into one summary row per snapshot and provider.

    Each chunk is partially aggregated before any shuffle, so no task holds an entire document.
    """
    array_path = ["snapshots", "providers"]
    snapshots_df = explode_list(pieces, "snapshots", array_path[:1], "snapshot")
    entries_df = explode_list(snapshots_df, "snapshot.providers", array_path, "entry")
    snapshot_fields = {
        "label": "label",
        "total_ytd": "totals.ytd",
        "alert_count": "totals.alertCount",
    }
    entry_aggs = {
        "provider": F.max("entry.provider"),
        "list_position": (col("entry_index") + 1).cast("int"),
        "ytd": F.max("entry.ytd"),
        "december_cumulative": last_given(
            try_element_at("entry.series", lit(-1))["cumulative"]
        ),
        "budget_alert": F.max("entry.budget.budgetAlert"),
        "week_count": F.max(
            length_so_far("entry.weeklySeries", [*array_path, "weeklySeries"])
        ),
        "service_count": F.max(
            length_so_far("entry.topServices", [*array_path, "topServices"])
        ),
        "top_service": first_given(get("entry.topServices", 0)["service"]),
    }
    summary_df = entries_df.groupBy("org_id", "snapshot_index", "entry_index").agg(
        *(
            F.max(f"snapshot.{field}").alias(name)
            for name, field in snapshot_fields.items()
        ),
        *(expr.alias(name) for name, expr in entry_aggs.items()),
    )
    snapshot_window = Window.partitionBy("org_id", "snapshot_index")
    summary_df = summary_df.withColumns(
        {name: F.max(name).over(snapshot_window) for name in snapshot_fields}
    )
    return summary_df.where(isnotnull("entry_index")).select(
        "org_id", "label", *entry_aggs, "total_ytd", "alert_count"
    )
