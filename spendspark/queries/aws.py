"""Queries over the AWS line items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendspark.functions.dates import DayRange
from spendspark.operators import aws, breakdowns
from spendspark.plans.cost_questions import export_aws_costs
from spendspark.queries.common import AS_OF
from spendspark.scratch import new_scratch_path
from spendspark.sources.tables import InputTables


def _load_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return InputTables(spark, folder)["aws_line_items"]


def aws_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all line items into spend rows: consumption per day, service and currency.

    Returns the rows a restatement would write, without modifying the store.
    """
    return aws.daily_spend(_load_line_items(spark, folder))


def aws_cost_breakdown(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Export year-to-date consumption by day, service and usage type to CSV, and read it back.

    Credits and refunds are excluded, so the result reflects usage rather than the amount paid.
    """
    ytd_range = DayRange.year_to_date(as_of)
    exported_df = export_aws_costs(
        _load_line_items(spark, folder),
        new_scratch_path(spark),
        start=ytd_range.start,
        end=ytd_range.end,
        group_by=["SERVICE", "USAGE_TYPE"],
    )
    daily_df = exported_df.withColumnRenamed("period_start", "usage_date")
    return daily_df.select(
        "org_id", "usage_date", "service", "usage_type", "unit", "amount"
    )


def aws_cost_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly cost per service for four teams' production and test environments in four regions.

    Shows how tag and dimension filters combine: AND across filters, OR across the values of each filter.
    """
    cost_filter = aws.AwsFilter(
        tags={
            "team": ["platform", "release", "storage", "network"],
            "environment": ["prod", "test"],
        },
        dimensions={"REGION": ["north-1", "north-2", "coast-1", "plains-3"]},
    )
    breakdown_df = aws.cost_breakdown(
        _load_line_items(spark, folder), None, granularity="MONTHLY", where=cost_filter
    ).rows
    monthly_df = breakdown_df.withColumnRenamed("period_start", "month_start")
    return monthly_df.select(
        "org_id", "month_start", "service", "unit", "amount", "row_count"
    )


def aws_hourly_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage quantities by hour, instance type and region.

    This grain is fine enough to identify individual test runs, including their size and duration.
    """
    breakdown = aws.cost_breakdown(
        _load_line_items(spark, folder),
        None,
        ["INSTANCE_TYPE", "REGION"],
        "HOURLY",
        "UsageQuantity",
    )
    hourly_df = breakdown.rows.withColumnsRenamed(
        {"period_start": "hour_start", "unit": "usage_unit", "amount": "quantity"}
    )
    return hourly_df.select(
        "org_id", "hour_start", "instance_type", "region", "usage_unit", "quantity"
    )


def breakdown_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals and shares by record type and service, including credits and refunds.

    Credit-funded accounts have a grand total near zero, so their shares use the sum of absolute amounts instead.
    """
    group_keys = ["RECORD_TYPE", "SERVICE"]
    return breakdowns.compute_shares(
        aws.cost_breakdown(
            _load_line_items(spark, folder),
            None,
            group_keys,
            "MONTHLY",
            where=aws.ALL_ITEMS_FILTER,
        )
    )


def aws_tag_values(spark: SparkSession, folder: str) -> DataFrame:
    """List all tag keys in use and their values.

    These can be used to filter and group costs. The value '' represents line items without the tag.
    """
    return aws.list_tag_values(_load_line_items(spark, folder))


def aws_tag_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly amortized cost per team and division, including untagged cost.

    Amortized cost spreads prepaid commitments over their usage, so no team is charged for the upfront purchase.
    """
    return aws.chargeback(
        _load_line_items(spark, folder),
        {"team": "TAG:team", "division": "COST_CATEGORY:Division"},
    )


def aws_metric_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the five cost metrics per account and month.

    If they agree, no reservations or discounts apply and a report can use any of them.
    """
    return aws.compare_cost_metrics(_load_line_items(spark, folder))


def aws_credit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return consumption, credit coverage and out-of-pocket cost per account and month.

    Shows what the bill would be without credits.
    """
    return aws.credit_coverage(_load_line_items(spark, folder))
