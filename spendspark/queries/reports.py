"""Queries for the published dashboard and report, and the daily update that generates them."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spendspark.operators.workload_views import ACCOUNT_VIEW, VIEWS
from spendspark.plans import daily, publishing
from spendspark.queries.common import AS_OF, GENERATED_AT, create_scratch_store
from spendspark.scratch import new_scratch_path
from spendspark.sinks.dashboard import summarize_dashboards, read_dashboards
from spendspark.sinks.report import read_reports
from spendspark.sinks.workload_document import write_workload_documents
from spendspark.sources.tables import InputTables


def dashboard_document(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish every organisation's dashboard, then read the documents back and summarise them.

    Each document contains all of the page's data for every month to date, so it can be served as a static file.
    """
    store = create_scratch_store(InputTables(spark, folder), "spend", "budgets")
    site_path = new_scratch_path(spark)
    publishing.publish_dashboards(store, as_of, GENERATED_AT, site_path)
    return summarize_dashboards(read_dashboards(spark, site_path))


def report_lines(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Publish the finance report and read its lines back.

    Each provider has seven metrics, plus five more if it has a budget. Each line includes its spreadsheet cell
    format.
    """
    store = create_scratch_store(InputTables(spark, folder), "spend", "budgets")
    site_path = new_scratch_path(spark)
    publishing.publish_report(store, as_of, site_path)
    return read_reports(spark, site_path)


def publish_site(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Publish the site for the previous month end and again for ``as_of``, then summarise the resulting files.

    A static page fetches these files from fixed paths, so republishing must overwrite them and leave no stale data.
    """
    store = create_scratch_store(
        InputTables(spark, folder), "spend", "budgets", "workload_rows"
    )
    site_path = new_scratch_path(spark)
    for publish_date in (as_of - timedelta(as_of.day), as_of):
        publishing.publish_site(
            store,
            publish_date,
            datetime.combine(publish_date, GENERATED_AT.timetz()),
            site_path,
        )
    return publishing.summarize_published_files(spark, site_path)


def workload_view_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all workload views, republish only the AWS account view a day later, and summarise the documents.

    An organisation with no AWS accounts gets an empty document, so it does not keep serving the removed views.
    """
    store = create_scratch_store(InputTables(spark, folder), "workload_rows")
    site_path = new_scratch_path(spark)
    for generated_at, views in (
        (GENERATED_AT - timedelta(1), VIEWS),
        (GENERATED_AT, [ACCOUNT_VIEW]),
    ):
        write_workload_documents(
            store.workload_summaries.current(), generated_at, site_path, views
        )
    return publishing.summarize_published_files(spark, site_path)


def daily_update(spark: SparkSession, folder: str, run_date: date = AS_OF) -> DataFrame:
    """Run the full daily update and return each provider's key metrics.

    The update ingests spend for all providers, publishes the dashboards and report, and writes alerts to the outbox.
    """
    tables = InputTables(spark, folder)
    return daily.run_daily_update(
        create_scratch_store(tables, "spend", "budgets"),
        run_date,
        new_scratch_path(spark),
        tables["gcp_billing_export"],
        tables["collector_runs"],
    )
