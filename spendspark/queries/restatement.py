"""Queries that measure late-arriving billing data and load it into the store."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spendspark.functions.dates import DayRange
from spendspark.operators import lateness
from spendspark.plans.restatement import collect_gcp_month, restate, restate_recent
from spendspark.queries.common import AS_OF, read_provider_spend, create_scratch_store
from spendspark.sources.tables import InputTables

BILLING_HISTORY = DayRange(date(2025, 7, 1), AS_OF + timedelta(days=1))
RUN_DATES = (date(2026, 7, 3), AS_OF)


def _load_raw_tables(tables: InputTables) -> tuple[DataFrame, DataFrame]:
    return tables["gcp_billing_export"], tables["aws_line_items"]


def collect_gcp(spark: SparkSession, folder: str, period: str = "2026-07") -> DataFrame:
    """Reload one month from the billing export and return the stored GCP spend.

    The month's existing rows are deleted first, so daily totals are not double-counted with the new per-service rows.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "spend")
    collect_gcp_month(store, tables["gcp_billing_export"], period)
    return read_provider_spend(store, "gcp")


def late_data_restatement(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = RUN_DATES
) -> DataFrame:
    """Run the daily restatement for each of ``run_dates`` and return the stored GCP and AWS spend.

    Each run reads only the rows that had arrived by then. A month outside the lookback window keeps the values from
    the last run that covered it.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "spend")
    for run_date in run_dates:
        restate_recent(store, run_date, *_load_raw_tables(tables))
    return read_provider_spend(store, "gcp", "aws")


def service_detail_backfill(
    spark: SparkSession, folder: str, date_range: DayRange = BILLING_HISTORY
) -> DataFrame:
    """Backfill the billing history at service granularity and summarise the changes per month.

    This one-off job replaces legacy daily totals. The returned row counts and amounts serve as its audit record.
    """
    tables = InputTables(spark, folder)
    return restate(
        create_scratch_store(tables, "spend"), date_range, *_load_raw_tables(tables)
    )


def late_cost_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each month's cost drift after close and the amount the daily restatement missed.

    Months with a missed amount must be restated manually.
    """
    return lateness.compute_cost_drift(*_load_raw_tables(InputTables(spark, folder)))


def approx_lateness_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the arrival delay of each organisation's billing rows.

    The 99th percentile indicates how many days of lookback each restatement run needs.
    """
    return lateness.lateness_percentiles(*_load_raw_tables(InputTables(spark, folder)))
