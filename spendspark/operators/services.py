"""Breakdown of each provider's spend by service."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, desc, format_string

from spendspark.functions.dates import DayRange, truncate_to_month
from spendspark.functions.money import safe_ratio, sum_money
from spendspark.functions.text import default_if_empty
from spendspark.operators.grouping import top_n_with_other, with_row_number
from spendspark.operators.metrics import with_as_of_dates
from spendspark.operators.providers import filter_known_providers
from spendspark.schemas import SERIES_KEY, SNAPSHOT_KEY

# Display name for spend stored as a daily total, with no service.
UNSPECIFIED = "(unspecified)"
TOP_SERVICES_LIMIT = 8


def service_totals(
    spend: DataFrame, providers: DataFrame, as_of: date, snapshots: bool = False
) -> DataFrame:
    """Return YTD and MTD spend for each service seen this year. These sum to the provider's totals."""
    ytd_spend = (
        filter_known_providers(spend, providers)
        .where(DayRange.year_to_date(as_of).holds_day("spend_date"))
        .withColumns(
            {
                "service": default_if_empty("service", UNSPECIFIED),
                "month_start": truncate_to_month("spend_date"),
            }
        )
    )
    if snapshots:
        monthly_totals = ytd_spend.groupBy(*SERIES_KEY, "service", "month_start").agg(
            F.sum("amount").alias("amount")
        )
        ytd_spend = monthly_totals.repartition(*SERIES_KEY, "service")
    return (
        with_as_of_dates(ytd_spend, as_of, snapshots)
        .where(col("month_start") <= col("as_of"))
        .groupBy(*SNAPSHOT_KEY, "service")
        .agg(
            sum_money("amount").alias("ytd"),
            sum_money("amount", col("month_start") == truncate_to_month("as_of")).alias(
                "monthly_spend"
            ),
        )
    )


def service_breakdown(
    spend: DataFrame, providers: DataFrame, as_of: date, snapshots: bool = False
) -> DataFrame:
    """Return ``service_totals`` with ``ytd_rank``, which ranks each provider's services by descending YTD spend."""
    totals = service_totals(spend, providers, as_of, snapshots)
    return with_row_number(totals, SNAPSHOT_KEY, [desc("ytd"), "service"], "ytd_rank")


def top_services_by_spend(
    spend: DataFrame, providers: DataFrame, as_of: date, top_n: int = TOP_SERVICES_LIMIT
) -> DataFrame:
    """Return the top services by YTD and MTD spend, with the remaining positive amounts in a final ``Other`` row."""
    partition_cols = [*SERIES_KEY, "metric"]
    amounts = (
        service_totals(spend, providers, as_of)
        .withColumnRenamed("monthly_spend", "month")
        .unpivot([*SERIES_KEY, "service"], ["ytd", "month"], "metric", "amount")
        .where(col("amount") > 0)
    )
    metric_window = Window.partitionBy(*partition_cols)
    service = coalesce("service", format_string("Other (%d)", "folded"))
    return top_n_with_other(
        amounts, partition_cols, "service", ["amount"], top_n
    ).select(
        *partition_cols,
        col("position").alias("spend_rank"),
        service.alias("service"),
        "amount",
        (100 * safe_ratio("amount", F.sum("amount").over(metric_window))).alias(
            "share_pct"
        ),
        bool_and(service == UNSPECIFIED).over(metric_window).alias("only_unspecified"),
    )
