"""Test workload cost queries: the job, project and account views, their summaries and the jobs that persist them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnull

from spendspark.functions.dates import DayRange, truncate_to_month
from spendspark.functions.money import sum_money, total
from spendspark.operators import workload_views, workloads
from spendspark.plans.publishing import publish_workloads
from spendspark.plans.workload_refresh import (
    WorkloadSources,
    refresh_workloads,
    store_workloads,
)
from spendspark.queries.common import AS_OF, GENERATED_AT, create_scratch_store
from spendspark.schemas import GROUP_KEY, VIEW_KEY
from spendspark.scratch import new_scratch_path
from spendspark.sinks.workload_document import (
    read_workload_documents,
    summarize_workload_documents,
)
from spendspark.sources.tables import InputTables


def _read_workload_rows(spark: SparkSession, folder: str) -> DataFrame:
    return InputTables(spark, folder)["workload_rows"]


def _sources(tables: InputTables) -> WorkloadSources:
    return WorkloadSources(
        tables["gcp_billing_export"],
        tables["aws_line_items"],
        tables["workload_accounts"],
    )


def workload_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the GCP cost of the scale and performance jobs, per day and SKU.

    This is the most granular view, but it only covers resources that have the job label.
    """
    return workload_views.by_job(InputTables(spark, folder)["gcp_billing_export"])


def workload_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return the GCP cost of the scale test projects, per day and service.

    This view does not rely on labels, so it also covers unlabelled resources and usage that predates job labels.
    """
    return workload_views.by_project(InputTables(spark, folder)["gcp_billing_export"])


def workload_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Return the AWS cost of the test accounts, per day and usage type.

    Line items have no job identifier, so dedicated test accounts are used as a proxy.
    """
    tables = InputTables(spark, folder)
    return workload_views.by_account(
        tables["aws_line_items"], tables["workload_accounts"]
    )


def workload_view_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly overlap in GCP cost between the job view and the project view.

    ``label_coverage`` is the share of the test projects' cost captured by the job view, which indicates how
    reliable that view is.
    """
    return workload_views.view_overlap(InputTables(spark, folder)["gcp_billing_export"])


def workload_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the stored rows to the top eight items per day and group, plus a remainder row.

    The long tail of low-cost items accounts for most rows but little of the cost. Totals are preserved.
    """
    return workloads.aggregate_and_compact(_read_workload_rows(spark, folder))


def workload_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each view in total and by group, month, day, and group and day.

    Returns all workload report aggregates in one table, with ``grain`` identifying the aggregation level.
    """
    return workloads.rollup(_read_workload_rows(spark, folder))


def workload_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organisation's total workload cost and the date range it covers.

    The project view is excluded from the total to avoid double-counting cost in the job view.
    """
    return workloads.org_summary(_read_workload_rows(spark, folder))


def workload_cost_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average cost per run for each job, project or account.

    Days with only leftover resources do not count as runs, but their cost is spread across the runs.
    """
    return workloads.cost_per_run(_read_workload_rows(spark, folder))


def workload_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twelve items by cost for each group and each view, plus a remainder row.

    This shows which resources to target when reducing a workload's cost.
    """
    return workloads.top_items(_read_workload_rows(spark, folder))


def discount_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly cost of the three views with and without discounts.

    The latest twelve months are listed first, followed by a total across all months. This shows what the tests
    would cost at list price.
    """
    column_prefixes = {"gcp": "gcp", "gcp-projects": "projects", "aws": "aws"}
    return workloads.discount_savings(
        _read_workload_rows(spark, folder), column_prefixes
    )


def workload_document(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the workload documents from the stored rows, then read them back and summarise them.

    No new data is ingested, so use this to republish after a layout change.
    """
    store = create_scratch_store(InputTables(spark, folder), "workload_rows")
    site = new_scratch_path(spark)
    publish_workloads(store, GENERATED_AT, site)
    return summarize_workload_documents(read_workload_documents(spark, site))


def workload_refresh(
    spark: SparkSession, folder: str, run_date: date = AS_OF
) -> DataFrame:
    """Run the daily refresh, which also publishes the documents, and return the workload table.

    Only the previous and current months are recomputed, which keeps the run cheap while picking up late costs.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "workload_rows")
    refresh_workloads(
        store,
        _sources(tables),
        DayRange.restated_on(run_date),
        GENERATED_AT,
        new_scratch_path(spark),
    )
    return workloads.normalize_workloads(store.workloads.read())


def workload_monthly_summary(
    spark: SparkSession, folder: str, run_date: date = AS_OF
) -> DataFrame:
    """Return the monthly cost per job, project and account from the store's summaries after a daily refresh.

    The stored history is summarised once. After the refresh, only the two restated months are recomputed.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "workload_rows")
    is_daily_total = isnull("item")
    store.workload_summaries.current()
    store_workloads(store, _sources(tables), DayRange.restated_on(run_date))
    by_month = store.workload_summaries.current().groupBy(
        *GROUP_KEY, truncate_to_month("usage_date").alias("month_start")
    )
    return by_month.agg(
        sum_money("cost", is_daily_total).alias("cost"),
        sum_money("gross", is_daily_total).alias("gross"),
        total("row_count", is_daily_total).alias("stored_rows"),
        count_if(is_daily_total).alias("day_count"),
        count("item").alias("item_count"),
    )


def workload_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the workload table from the full billing history and return a monthly summary.

    Run this once, on an empty store. Daily refreshes keep the table up to date afterwards.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables)
    store_workloads(store, _sources(tables), window=None)
    by_month = store.workloads.read().groupBy(
        *VIEW_KEY, truncate_to_month("usage_date").alias("month_start")
    )
    return by_month.agg(
        count("*").alias("stored_rows"),
        count_distinct("group_name").alias("group_count"),
        sum_money("cost").alias("cost"),
        sum_money("gross").alias("gross"),
    )
