"""Annual budgets: projections, runway, alerts and budget request handling."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bround,
    call_function,
    coalesce,
    col,
    concat,
    count,
    date_add,
    date_sub,
    dayofyear,
    explode,
    format_string,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
    year,
)

from spendspark.functions.columns import collect_ordered_list
from spendspark.functions.dates import DayRange, to_local_date, valid_date_or_null
from spendspark.functions.money import USD, as_double, to_money, sum_money
from spendspark.functions.text import empty_to_null
from spendspark.operators.metrics import provider_metrics
from spendspark.operators.providers import filter_known_providers
from spendspark.schemas import DAY_KEY, SERIES_KEY

DEFAULT_ALERT_THRESHOLD = 0.9
AVERAGE_MONTH_DAYS = 30.4375

# The alert message, in chat markup: a heading, then a line for each alerting provider.
ALERT_HEADING = ":rotating_light: *Cloud budget alerts*\n"
ALERT_LINE_TEMPLATE = "• *%s*: projected %.0f / budget %s (%.1f%% utilization)\n"

# The ``budget_outlook`` columns that summarize a provider's status.
KEY_METRIC_COLUMNS = [
    "monthly_spend",
    "ytd",
    "projected_year_total",
    "budget_utilization",
    "budget_alert",
]


def budget_outlook(
    spend: DataFrame,
    budgets: DataFrame,
    providers: DataFrame,
    as_of: date,
    snapshots: bool = False,
) -> DataFrame:
    """Return ``metrics.provider_metrics`` with the projection and runway for the budget of the ``as_of`` year.

    Budget columns are null unless the budget is positive; there is no fallback to other years. The
    budget's currency, if set, overrides the provider's.
    """
    return join_budgets(
        provider_metrics(spend, providers, as_of, snapshots), budgets, as_of
    )


def join_budgets(metrics: DataFrame, budgets: DataFrame, as_of: date) -> DataFrame:
    """Build ``budget_outlook`` from precomputed metrics."""
    has_budget = col("annual_budget") > 0
    current_budgets = budgets.where(col("budget_year") == as_of.year).select(
        *SERIES_KEY,
        empty_to_null("currency").alias("budget_currency"),
        when(has_budget, col("annual_budget")).alias("annual_budget"),
        when(has_budget, col("alert_threshold")).alias("alert_threshold"),
    )
    budget = as_double("annual_budget")
    threshold = col("alert_threshold")
    projected = col("burn_rate_31_dec")
    budget_columns = {
        "projected_year_total": projected,
        "budget_utilization": projected / budget,
        "remaining": budget - projected,
        "budget_alert": (threshold > 0) & (projected / budget >= threshold),
        **_runway_columns(),
    }
    return (
        metrics.join(current_budgets, SERIES_KEY, "left")
        .withColumns(
            {name: when(has_budget, value) for name, value in budget_columns.items()}
        )
        .withColumn("currency", coalesce("budget_currency", "currency"))
        .drop("budget_currency")
    )


def _runway_columns() -> dict[str, Column]:
    has_spend = col("ytd") > 0
    # Runway in days is this numerator divided by ytd. Decimal arithmetic keeps whole-day results exact.
    numerator = (col("annual_budget") - col("ytd")) * dayofyear("as_of").cast(
        "decimal(3,0)"
    )
    runway_days = when(has_spend, as_double(numerator) / as_double("ytd")).otherwise(
        0.0
    )
    is_in_range = has_spend & (F.abs(runway_days) < date.max.toordinal())
    whole_days = when(
        is_in_range, call_function("div", numerator, col("ytd")).cast("int")
    )
    return {
        "days_until_budget_exhausted": runway_days,
        "months_until_budget_exhausted": runway_days / AVERAGE_MONTH_DAYS,
        "budget_exhausted_date": valid_date_or_null(date_add("as_of", whole_days)),
        "status": when(~has_spend, "no_burn")
        .when(runway_days <= 0, "already_spent")
        .when(whole_days < col("days_remaining_in_year"), "at_risk")
        .otherwise("ok"),
    }


def select_key_metrics(outlook: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``KEY_METRIC_COLUMNS`` from ``budget_outlook``, projecting the year total even without a budget."""
    projected = outlook.withColumn("projected_year_total", col("burn_rate_31_dec"))
    return projected.select(*SERIES_KEY, *extra_columns, *KEY_METRIC_COLUMNS)


def build_alert_digest(outlook: DataFrame) -> DataFrame:
    """Build one message per organisation and date in ``budget_outlook`` that has an alerting provider."""
    line = format_string(
        ALERT_LINE_TEMPLATE,
        "display_name",
        bround("projected_year_total"),
        bround("annual_budget").cast("string"),
        bround(100 * col("projected_year_total") / as_double("annual_budget"), 1),
    )
    message = concat(
        lit(ALERT_HEADING), array_join(collect_ordered_list(line, "sort_order"), "")
    )
    alerts = outlook.where("budget_alert").groupBy("org_id", "as_of")
    return alerts.agg(
        count("*").cast("int").alias("alert_count"), message.alias("message")
    )


def alert_history(
    spend: DataFrame, budgets: DataFrame, providers: DataFrame, as_of: date
) -> DataFrame:
    """Return the ranges of consecutive days this year on which a daily budget check would have alerted."""
    ytd_range = DayRange.year_to_date(as_of)
    monitored_budgets = filter_known_providers(budgets, providers).where(
        (col("budget_year") == as_of.year)
        & (col("annual_budget") > 0)
        & (col("alert_threshold") > 0)
    )
    daily = (
        spend.where(ytd_range.holds_day("spend_date"))
        .groupBy(*DAY_KEY)
        .agg(F.sum("amount").alias("amount"))
    )

    # Forward-fill each year-to-date total until the next day with rows. No alert can fire before the first such day.
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("spend_date")
    running_totals = daily.join(monitored_budgets, SERIES_KEY).withColumns(
        {
            "ytd": as_double(F.sum("amount").over(series_window)),
            "holds_through": coalesce(
                date_sub(lead("spend_date").over(series_window), 1), lit(as_of)
            ),
        }
    )
    days_in_year = 366 if calendar.isleap(as_of.year) else 365
    alert_days = (
        running_totals.withColumn(
            "day", explode(sequence("spend_date", "holds_through"))
        )
        .withColumn(
            "utilization",
            col("ytd") * days_in_year / dayofyear("day") / as_double("annual_budget"),
        )
        .where(col("utilization") >= col("alert_threshold"))
    )
    streak_id = unix_date("day") - row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("day")
    )
    return (
        alert_days.withColumn("stretch", streak_id)
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.max("utilization").alias("peak_utilization"),
            (F.max("day") == as_of).alias("still_open"),
        )
        .drop("stretch")
    )


def consumption_status(
    daily_consumption: DataFrame, budgets: DataFrame, provider: str
) -> DataFrame:
    """Find the first dates on which cumulative consumption reached each year's alert threshold and budget.

    ``daily_consumption`` has one ``amount`` per ``org_id`` and ``usage_date``.
    """
    year_key = ["org_id", "budget_year"]
    provider_budgets = budgets.where(
        (col("provider") == provider) & (col("annual_budget") > 0)
    )
    running_totals = (
        daily_consumption.withColumn("budget_year", year("usage_date"))
        .join(provider_budgets, year_key)
        .withColumn(
            "so_far",
            F.sum("amount").over(Window.partitionBy(*year_key).orderBy("usage_date")),
        )
    )
    threshold = when(
        col("alert_threshold") > 0, col("alert_threshold").try_cast("decimal(18,12)")
    )

    def first_date_reaching(limit: Column) -> Column:
        return F.min(when(to_money("so_far") >= limit, col("usage_date")))

    return running_totals.groupBy(*year_key, "annual_budget").agg(
        sum_money("amount").alias("consumed"),
        first_date_reaching(threshold * col("annual_budget")).alias("threshold_day"),
        first_date_reaching(col("annual_budget")).alias("day_zero"),
    )


def validate_requests(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each budget request; it is null for valid requests."""
    known_providers = providers.select("provider", lit(True).alias("known"))
    reason = (
        when(col("known").isNull(), "unknown provider")
        .when(col("amount").isNull(), "no amount")
        .when(col("amount") <= 0, "amount is not above 0")
    )
    return requests.join(known_providers, "provider", "left").select(
        *requests.columns, reason.alias("reason")
    )


def requests_to_budgets(validated_requests: DataFrame) -> DataFrame:
    """Convert valid requests to budget rows, filling in defaults for missing fields."""
    return validated_requests.where(col("reason").isNull()).select(
        *SERIES_KEY,
        coalesce("budget_year", year(to_local_date("requested_at"))).alias(
            "budget_year"
        ),
        col("amount").alias("annual_budget"),
        coalesce("currency", lit(USD)).alias("currency"),
        coalesce("alert_threshold", lit(DEFAULT_ALERT_THRESHOLD)).alias(
            "alert_threshold"
        ),
        "requested_at",
        "request_id",
    )
