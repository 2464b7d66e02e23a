"""Queries that parse saved API responses and apply them to the store."""

from pyspark.sql import DataFrame, SparkSession

from spendspark.plans.collection import collect_runs
from spendspark.queries.common import read_provider_spend, create_scratch_store
from spendspark.schemas import SPEND_COLUMNS
from spendspark.scratch import materialize
from spendspark.sources.collectors import (
    aws_pages,
    digitalocean,
    fastly,
    ibm,
    responses,
)
from spendspark.sources.tables import InputTables


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return InputTables(spark, folder)["collector_runs"]


def _spend_rows_by_run(entries: DataFrame) -> DataFrame:
    return responses.extract_spend_rows(materialize(entries)).select(
        "run_id", *SPEND_COLUMNS
    )


def _run_collection(spark: SparkSession, folder: str, *providers: str) -> DataFrame:
    store = create_scratch_store(InputTables(spark, folder), "spend")
    collect_runs(store, _runs(spark, folder), providers)
    return read_provider_spend(store, *providers)


def aws_cost_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse cost rows from the response pages of all successful AWS runs. Failed runs are written to the run log.

    Unlike the collection job, this keeps periods that have only a total and includes each row's page and position.
    """
    cells = materialize(aws_pages.parse_cost_cells(_runs(spark, folder)))
    create_scratch_store(InputTables(spark, folder)).run_log.append(
        responses.get_run_outcomes(cells)
    )
    return aws_pages.extract_cost_rows(cells)


def invoice_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Split each DigitalOcean invoice summary into product lines that sum to its gross amount.

    Any remainder not covered by the items goes to an ``(other)`` line, so the totals reconcile.
    """
    return digitalocean.extract_reconciled_lines(_runs(spark, folder))


def do_invoice_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly spend per product for each successful DigitalOcean run.

    Comparing runs shows how an invoice changed between its preview and its final version.
    """
    return _spend_rows_by_run(digitalocean.entries(_runs(spark, folder)))


def ibm_monthly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly spend per resource for each successful IBM run.

    Comparing runs shows how a month's usage accumulated or was corrected.
    """
    return _spend_rows_by_run(ibm.entries(_runs(spark, folder)))


def fastly_bandwidth(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily bandwidth in gigabytes for each successful Fastly run.

    Comparing runs shows which days were corrected later.
    """
    return _spend_rows_by_run(fastly.entries(_runs(spark, folder)))


def collect_aws(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the AWS runs, each overwriting its date range, and return the stored spend.

    For each day, the latest successful run covering it wins, even if it returned no rows. Failed runs change nothing.
    """
    return _run_collection(spark, folder, "aws")


def collect_digitalocean(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the DigitalOcean runs, each overwriting its invoice months, and return the stored spend.

    Spend is the gross invoice amount before credits. The current month comes from the invoice preview.
    """
    return _run_collection(spark, folder, "digitalocean")


def collect_ibm(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the runs of both IBM providers, each overwriting its months, and return the stored spend.

    Reports are monthly, so a run that starts mid-month still overwrites the entire month.
    """
    return _run_collection(spark, folder, *ibm.PROVIDERS)


def collect_fastly(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all Fastly runs and return the stored bandwidth.

    Bandwidth is stored in gigabytes so that a bandwidth allowance can be tracked like a budget.
    """
    return _run_collection(spark, folder, "fastly")


def spend_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows deleted, inserted and updated per provider when all saved runs are applied.

    Far more deletes than inserts suggests that a collector is returning incomplete data.
    """
    return collect_runs(
        create_scratch_store(InputTables(spark, folder), "spend"), _runs(spark, folder)
    ).changes
