"""Metrics on late-arriving billing data and its impact on previously published totals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    floor,
    isnotnull,
    last_day,
    lit,
    percentile_approx,
    unix_micros,
)

from spendspark.functions.dates import daily_run_start, to_local_date, truncate_to_month
from spendspark.functions.money import sum_micros, sum_money, total
from spendspark.operators import aws, gcp
from spendspark.schemas import SERIES_KEY

PERCENTILES = (50, 90, 99)

# Accuracy for ``percentile_approx``: the relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def compute_cost_drift(gcp_export: DataFrame, aws_items: DataFrame) -> DataFrame:
    """Return each month's cost at month close, at the last daily run that restated it, and with all data received."""
    gcp_costs = gcp.dated_cost_lines(gcp_export).select(
        "org_id", "usage_date", "export_time", "net_micros", "charge_count"
    )
    aws_usage = aws.filter_line_items(aws_items)
    aws_costs = aws_usage.select(
        "org_id",
        to_local_date("usage_start_time"),
        "posted_at",
        "unblended_cost",
        lit(1),
    )
    return _compute_provider_drift(gcp_costs, "gcp", sum_micros).unionByName(
        _compute_provider_drift(aws_costs, "aws", sum_money)
    )


def _compute_provider_drift(
    df: DataFrame, provider: str, sum_fn: Callable[..., Column]
) -> DataFrame:
    next_month = add_months("month_start", 1)
    arrived_by_close = col("arrived_at") < daily_run_start(next_month)
    arrived_by_restatement = col("arrived_at") < daily_run_start(last_day(next_month))
    return (
        df.toDF("org_id", "usage_date", "arrived_at", "amount", "row_count")
        .withColumns(
            {"provider": lit(provider), "month_start": truncate_to_month("usage_date")}
        )
        .groupBy(*SERIES_KEY, "month_start")
        .agg(
            sum_fn("amount").alias("final_amount"),
            sum_fn("amount", arrived_by_close).alias("at_close"),
            sum_fn("amount", arrived_by_restatement).alias("at_last_restatement"),
            sum_fn("amount", ~arrived_by_restatement).alias("missed_amount"),
            total("row_count", ~arrived_by_restatement).alias("missed_rows"),
        )
    )


def lateness_percentiles(gcp_export: DataFrame, aws_items: DataFrame) -> DataFrame:
    """Return approximate percentiles of the delay between usage and row arrival, in whole seconds."""

    def compute_delays(df: DataFrame, provider: str, arrival_col: str) -> DataFrame:
        delay_seconds = floor(
            (unix_micros(arrival_col) - unix_micros("usage_start_time")) / 1_000_000
        )
        timestamped_df = df.where(isnotnull("usage_start_time"))
        return timestamped_df.select(
            "org_id", lit(provider).alias("provider"), delay_seconds.alias("seconds")
        )

    percentiles = percentile_approx(
        "seconds", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        compute_delays(gcp_export, "gcp", "export_time")
        .unionByName(compute_delays(aws_items, "aws", "posted_at"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("row_count"),
            F.max("seconds").alias("max_seconds"),
            *(
                percentiles[index].alias(f"p{p}_seconds")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )
