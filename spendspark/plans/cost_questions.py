"""Ad-hoc cost queries over raw billing rows, exported as CSV. They never read or write a store.

Each requires a date range: either a ``period`` (YYYY-MM), or both ``start`` and ``end`` (exclusive).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from spendspark.functions.dates import DayRange
from spendspark.functions.labels import JOB_LABEL
from spendspark.operators import aws, gcp
from spendspark.operators.breakdowns import Breakdown
from spendspark.scratch import materialize
from spendspark.sinks.exports import publish_breakdown


def export_aws_costs(
    line_items: DataFrame,
    output_path: str,
    *,
    period: str | None = None,
    start: date | None = None,
    end: date | None = None,
    group_by: Sequence[str] = ("SERVICE",),
    granularity: str = "DAILY",
    metric: str = aws.DEFAULT_METRIC,
    where: aws.AwsFilter = aws.CONSUMPTION_FILTER,
) -> DataFrame:
    """Export ``aws.cost_breakdown`` and return the rows read back from the export."""
    date_range = DayRange.resolve(period, start, end)
    return publish_breakdown(
        aws.cost_breakdown(
            line_items, date_range, group_by, granularity, metric, where
        ),
        output_path,
    )


def export_gcp_costs(
    gcp_export: DataFrame,
    output_path: str,
    *,
    period: str | None = None,
    start: date | None = None,
    end: date | None = None,
    group_by: Sequence[str] = ("service",),
    where: gcp.GcpFilter = gcp.ALL_ROWS_FILTER,
    job_label: str = JOB_LABEL,
) -> Breakdown:
    """Export the net cost from ``gcp.cost_breakdown`` and return the breakdown, which also includes the list cost."""
    breakdown = gcp.cost_breakdown(
        gcp_export, DayRange.resolve(period, start, end), group_by, where, job_label
    )
    materialized = Breakdown(materialize(breakdown.rows), breakdown.keys)
    publish_breakdown(materialized, output_path)
    return materialized
