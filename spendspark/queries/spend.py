"""Queries that aggregate stored spend by service, week and month, and check its data quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendspark.operators import (
    audits,
    metrics,
    providers,
    series,
    services,
    trends,
    workloads,
)
from spendspark.queries.common import (
    AS_OF,
    load_input_outlook,
    load_spend_and_providers,
)
from spendspark.sources.tables import InputTables


def provider_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each spend row with attributes from the provider dimension.

    All reports ignore rows where ``known`` is false, so use this query to find misspelt providers.
    """
    return providers.join_provider_dimension(*load_spend_and_providers(spark, folder))


def service_breakdown(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each provider's year-to-date and month-to-date spend by service, ranked.

    Daily totals with no service appear as ``(unspecified)``, so the services sum exactly to the provider's totals.
    """
    return services.service_breakdown(
        *load_spend_and_providers(spark, folder), as_of
    ).drop("as_of")


def top_spenders(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each provider's top eight services by spend for the year and the month, plus one row for the rest.

    The result is intended for charts. Only positive totals are included, so the percentages sum to 100.
    """
    return services.top_services_by_spend(
        *load_spend_and_providers(spark, folder), as_of
    )


def monthly_forecast(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each provider's twelve months of actuals and run-rate forecasts, with a running total.

    The current month combines its actuals with the run rate for its remaining days. December's running total is the
    projected annual spend.
    """
    return series.monthly_forecast(
        metrics.provider_metrics(*load_spend_and_providers(spark, folder), as_of)
    ).drop("as_of")


def weekly_spend(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate year-to-date spend by week for daily-billed providers.

    Weeks run from Saturday to Friday and smooth out day-of-week seasonality. Weeks with no rows are omitted.
    """
    return series.weekly_spend(*load_spend_and_providers(spark, folder), as_of).drop(
        "as_of"
    )


def weekly_spend_amortized(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate year-to-date spend by week for monthly-billed providers, amortising each invoice over its month.

    Otherwise a whole invoice would fall into one week and could not be compared with daily-billed providers.
    """
    return series.amortized_weekly_spend(
        *load_spend_and_providers(spark, folder), as_of
    ).drop("as_of")


def provider_comparison(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each provider's cumulative spend by month, as a percentage of budget and in dollars.

    Percentages make providers of any size or billing unit comparable on one chart; dollars show absolute spend.
    """
    comparison = series.provider_comparison(load_input_outlook(spark, folder, as_of))
    return comparison.select(
        "org_id", "chart_mode", "provider", "month_no", "path_value", "monthly_budget"
    )


def series_averages(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the mean weekly spend per provider and the mean daily cost per workload view.

    Charts use these means as the baseline for individual weeks or days.
    """
    weekly_totals = series.weekly_series(
        *load_spend_and_providers(spark, folder), as_of
    )
    daily_costs = workloads.daily_view_costs(
        InputTables(spark, folder)["workload_rows"]
    )
    weekly_means = series.series_means(
        weekly_totals, "provider_weekly", "provider", "amount"
    )
    return weekly_means.unionByName(
        series.series_means(daily_costs, "view_daily", "view_name", "cost")
    )


def forecast_backtest(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the mean absolute error of both run-rate projections over the days of each completed month.

    The lower error shows whether the month-to-date or the year-to-date rate better predicts a provider's month.
    """
    return series.forecast_backtest(*load_spend_and_providers(spark, folder), as_of)


def spend_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored days with double-counted spend, incorrect dates, mixed currencies or an unknown provider.

    Reports aggregate the stored rows as they are, so these issues silently distort them until the day is reloaded.
    """
    return audits.find_data_quality_issues(*load_spend_and_providers(spark, folder))


def spend_coverage_gaps(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find the days and invoices that are missing from the store and need a backfill.

    Missing days lower the year-to-date run rate. A trailing gap usually means that a collector has stopped.
    """
    return audits.find_coverage_gaps(*load_spend_and_providers(spark, folder), as_of)


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored GCP and AWS spend against the raw billing rows by month.

    This read-only check identifies the months to restate and the day with the largest discrepancy in each.
    """
    tables = InputTables(spark, folder)
    return audits.reconcile(
        tables["spend"], tables["gcp_billing_export"], tables["aws_line_items"]
    )


def multi_year_trends(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each provider's monthly spend across archived and current years, with trailing totals and growth.

    The other reports reset every January, whereas this one shows year-over-year change.
    """
    tables = InputTables(spark, folder)
    return trends.monthly_trends(
        tables["spend_archive"].union(tables["spend"]), tables["providers"], as_of
    )
