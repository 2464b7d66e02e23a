"""Queries for summary metrics, budgets and alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from spendspark.functions.dates import format_month
from spendspark.operators import budgets, credit_pools, metrics
from spendspark.operators.providers import filter_known_providers
from spendspark.plans.budgeting import apply_budget_requests, enqueue_alerts
from spendspark.queries.common import AS_OF, load_input_outlook, create_scratch_store
from spendspark.schemas import SERIES_KEY, SNAPSHOT_KEY
from spendspark.sources.tables import InputTables


def spend_metrics(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each provider's unit, month- and year-to-date spend, and daily averages for this month and last month.

    These metrics appear at the top of every report. The current month's average counts only days with data, so
    late-arriving billing data does not lower it.
    """
    return load_input_outlook(spark, folder, as_of).select(
        *SERIES_KEY,
        "currency",
        "monthly_spend",
        "ytd",
        "last_month_avg_daily",
        "days_elapsed_in_month",
        "current_month_avg_daily",
    )


def spend_run_rate(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Project each provider's month-end and year-end spend at the current run rates.

    The monthly projection uses only the current month. The yearly projection uses the full year to date, so a
    single outlier week has little effect on it.
    """
    tables = InputTables(spark, folder)
    return metrics.provider_metrics(tables["spend"], tables["providers"], as_of).select(
        *SERIES_KEY,
        "monthly_projected",
        "yearly_based_on_this_month",
        "daily_rate",
        "days_remaining_in_year",
        "burn_rate_31_dec",
        "daily_avg_over_one_year",
        "partial_month",
    )


def budget_projection(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each provider's projected annual spend with this year's budget.

    An alert fires when the projection reaches the threshold fraction of the budget, well before the budget is
    exhausted. For providers without a budget, the columns after ``ytd`` are null.
    """
    return load_input_outlook(spark, folder, as_of).select(
        *SERIES_KEY,
        "ytd",
        "annual_budget",
        "alert_threshold",
        "projected_year_total",
        "budget_utilization",
        "remaining",
        "budget_alert",
    )


def budget_runway(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each budget's runway and exhaustion date at the year-to-date daily rate.

    ``status`` is already_spent, at_risk (exhausted before 31 December), ok, or no_burn (nothing has been
    spent).
    """
    budgeted_df = load_input_outlook(spark, folder, as_of).where(
        isnotnull("annual_budget")
    )
    return budgeted_df.select(
        *SERIES_KEY,
        "days_until_budget_exhausted",
        "months_until_budget_exhausted",
        "budget_exhausted_date",
        "status",
    )


def monthly_snapshots(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each provider's metrics at every month-end of the year so far and at ``as_of``.

    Snapshots are recomputed from the current table, so they include later corrections. Use them to track how the
    outlook changed over time.
    """
    return load_input_outlook(spark, folder, as_of, snapshots=True).select(
        *SNAPSHOT_KEY,
        format_month("as_of").alias("label"),
        "monthly_spend",
        "ytd",
        "last_month_avg_daily",
        "days_elapsed_in_month",
        "monthly_projected",
        "burn_rate_31_dec",
        "budget_utilization",
        "budget_alert",
    )


def portfolio_totals(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each organisation's USD totals and alert count at every month-end of the year so far and at ``as_of``.

    Providers measured in other units, such as gigabytes, are included in the alert count but not in the totals.
    """
    return metrics.portfolio_totals(
        load_input_outlook(spark, folder, as_of, snapshots=True)
    )


def budget_alert_digest(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a budget check and return the outbox, with one message per organisation that has an alert.

    Messages are formatted for a chat webhook. The outbox consumer is responsible for delivering them.
    """
    return enqueue_alerts(
        create_scratch_store(InputTables(spark, folder), "spend", "budgets"), as_of
    )


def budget_alert_history(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the date ranges in the current year during which each provider's alert was active.

    Shows whether an alert is new or long-standing, and whether a tight threshold is causing it to flap.
    """
    tables = InputTables(spark, folder)
    return budgets.alert_history(
        tables["spend"], tables["budgets"], tables["providers"], as_of
    )


def budget_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending budget requests and return all budgets.

    The latest valid request per provider and year wins. Invalid requests are logged in the store with the reason.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "budgets")
    apply_budget_requests(store, tables["budget_requests"])
    return store.budgets.read()


def credit_pool_runway(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the remaining balance and exhaustion date of each provider's donated credits.

    Spend is deducted from the earliest-expiring grant first. Actual billed credits are included for comparison.
    """
    tables = InputTables(spark, folder)
    billed_credits = credit_pools.extract_billed_credits(
        tables["gcp_billing_export"], tables["aws_line_items"]
    )
    grants = filter_known_providers(tables["credit_grants"], tables["providers"])
    return credit_pools.compute_pool_runway(
        tables["spend"], billed_credits, grants, as_of
    )
