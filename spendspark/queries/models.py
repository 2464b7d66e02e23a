"""Queries that run statistical and machine learning models on the billing history."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendspark.models import (
    anomalies,
    job_labels,
    level_shifts,
    nowcast,
    overrun_risk,
    project_mix,
    seasonal,
)
from spendspark.queries.common import AS_OF, load_spend_and_providers
from spendspark.sources.tables import InputTables

logger = logging.getLogger(__name__)

# Labelled clusters from this date onward are held out to evaluate imputation accuracy.
HOLDOUT_START_DATE = date(2026, 6, 1)


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which a provider's spend spiked above its trailing four-week baseline.

    This flags runaway spend on its first day, whereas the annual projection takes weeks to reflect it.
    """
    return anomalies.detect_spend_spikes(*load_spend_and_providers(spark, folder))


def spend_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Split each provider's daily spend into segments at its level shifts.

    The year-to-date run rate averages out a sustained increase or decrease. The last segment gives the current level.
    """
    return level_shifts.detect_level_shifts(*load_spend_and_providers(spark, folder))


def seasonal_spend_forecast(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast the remaining months of the year from each provider's trend and day-of-week seasonality.

    Unlike the flat run rate, this accounts for growing or shrinking spend.
    """
    return seasonal.forecast_seasonal_spend(
        *load_spend_and_providers(spark, folder), as_of
    )


def budget_overrun_risk(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that each budgeted provider ends the year over budget.

    The estimate is based on how spend has deviated from its recent level across all organisations. It ranks cases
    that a binary alert cannot distinguish.
    """
    tables = InputTables(spark, folder)
    return overrun_risk.estimate_overrun_risk(
        tables["spend"], tables["budgets"], tables["providers"], as_of
    )


def overrun_risk_backtest(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the overrun risk on the same calendar date of each archived year.

    Comparing it with the run-rate prediction and the year-end actuals shows how reliable the current probabilities
    are. Each estimate uses only the spend up to its own date.
    """
    tables = InputTables(spark, folder)
    budgets = tables["budget_archive"].where(
        col("budget_year").between(date.min.year, as_of.year)
    )
    years = [
        year for (year,) in budgets.select("budget_year").distinct().collect()
    ] or [as_of.year]
    backtest_dates = [
        date(year, as_of.month, 1) + timedelta(as_of.day - 1) for year in years
    ]
    return overrun_risk.backtest(
        tables["spend_archive"], budgets, tables["providers"], backtest_dates
    )


def late_cost_nowcast(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the final GCP cost of recent days, including billing rows that have not arrived yet.

    Without this correction, the last few days always look like a drop in spend.
    """
    return nowcast.nowcast(InputTables(spark, folder)["gcp_billing_export"], as_of)


def job_label_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the job label of every unlabelled or held-out test cluster, and log the holdout accuracy.

    This extends per-job cost attribution to clusters that lost their label or ran before it was introduced.
    """
    imputation = job_labels.impute_jobs(
        InputTables(spark, folder)["gcp_billing_export"], HOLDOUT_START_DATE
    )
    logger.info(
        "job imputation on held-out clusters: %s", imputation.accuracy.first().asDict()
    )
    return imputation.predictions


def project_mix_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster GCP projects into six peer groups by service mix, with each project's distance from its group.

    Projects are only comparable when their workloads are similar, and outliers within a group are worth reviewing.
    """
    return project_mix.cluster_projects(
        InputTables(spark, folder)["gcp_billing_export"]
    )
