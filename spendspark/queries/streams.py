"""Streaming jobs, each run until its entire input table has been processed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spendspark.plans.budgeting import refresh_figures
from spendspark.plans.collection import collector_health
from spendspark.queries.common import AS_OF, create_scratch_store
from spendspark.schemas import WORKLOAD_KEY
from spendspark.scratch import new_scratch_path
from spendspark.sources.csv_profiles import load_default_profiles
from spendspark.sources.tables import InputTables
from spendspark.streaming import billing, loads


def stream_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files from the drop folder and return the resulting spend table.

    The result matches a batch ingest, regardless of how the files are split into micro-batches.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "spend")
    profiles = load_default_profiles(tables["csv_profiles"], store.providers)
    loads.watch_dropped_files(
        store, tables.stream("csv_files"), profiles=profiles
    ).awaitTermination()
    return store.spend.read()


def stream_spend_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files from the drop folder and return every revision of each spend amount, with its delta.

    The spend table keeps only the latest value. The revision history shows what was reported before a correction,
    and which file made the correction.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "spend")
    profiles = load_default_profiles(tables["csv_profiles"], store.providers)
    query = loads.watch_dropped_files(
        store, tables.stream("csv_files"), profiles=profiles, keep_history=True
    )
    query.awaitTermination()
    return store.revisions.read()


def stream_report_refresh(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Stream files from the drop folder, refresh the report metrics per micro-batch, and return the final metrics.

    The outbox is refreshed too, so a new file can trigger an alert without waiting for the daily update.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "spend", "budgets")
    profiles = load_default_profiles(tables["csv_profiles"], store.providers)
    query = loads.watch_dropped_files(
        store, tables.stream("csv_files"), profiles=profiles, report_date=lambda: as_of
    )
    query.awaitTermination()
    # With no input files no micro-batch runs, but the stored spend still needs metrics.
    if store.figures.read().isEmpty():
        refresh_figures(store, as_of)
    return store.figures.read().drop("as_of")


def stream_idle_refresh(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the report metrics of an idle drop folder stream, at the previous month end and at ``as_of``.

    Projections change with the date even without new data. Refreshing only on file arrival would keep showing
    a past month and stale alerts.
    """

    def run_stream(report_date: date) -> None:
        loads.watch_dropped_files(
            store, drop_folder, report_date=lambda: report_date
        ).awaitTermination()

    store = create_scratch_store(InputTables(spark, folder), "spend", "budgets")
    drop_folder = new_scratch_path(spark)
    run_stream(as_of - timedelta(days=as_of.day))
    run_stream(as_of)
    return store.figures.read()


def stream_collector_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the saved collector runs and return each collector's health.

    An old ``last_ok_at`` or many failed runs indicate that a provider's data is going stale.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "spend")
    loads.watch_collector_runs(
        store, tables.stream("collector_runs")
    ).awaitTermination()
    return collector_health(store)


def stream_gcp_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the GCP billing export and return net spend per day and service.

    Late-arriving rows are never dropped: unlike the daily restatement, the stream also corrects older months.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables)
    billing.watch_gcp_spend(
        store, tables.stream("gcp_billing_export")
    ).awaitTermination()
    return store.gcp_daily_spend.read()


def stream_workload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the GCP billing export and return the compacted job view.

    A late-arriving row can change a day's top items by cost, and the view is updated accordingly.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables)
    billing.watch_job_workloads(
        store, tables.stream("gcp_billing_export")
    ).awaitTermination()
    return store.workloads.read().select(*WORKLOAD_KEY, "is_tail", "cost", "gross")


def stream_aws_budget_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Stream AWS line items and return the dates on which consumption reached each alert threshold and budget.

    Unlike the projection-based alert, this uses actual spend.
    """
    tables = InputTables(spark, folder)
    store = create_scratch_store(tables, "budgets")
    billing.watch_aws_budgets(store, tables.stream("aws_line_items")).awaitTermination()
    return store.aws_budget_status.read()
