"""Parse IBM usage reports. Each response holds one month's billable cost per resource."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    inline_outer,
    lit,
    when,
)

from spendspark.functions.dates import parse_iso_month, truncate_to_month
from spendspark.functions.money import USD, to_money
from spendspark.functions.text import empty_to_null, trim_whitespace
from spendspark.sources.collectors.responses import (
    MISSING_WINDOW_ERROR,
    RUN_COLUMNS,
    parsed_responses,
)

PROVIDERS = ("ibm-power", "ibm-z")

# HTTP status the API returns for a month with no usage.
NO_USAGE_STATUS = 404

_REPORT_SCHEMA = "struct<resources: array<struct<resource_id: string, resource_name: string, billable_cost: decimal(38,20)>>>"


def entries(runs: DataFrame, providers: Sequence[str] = PROVIDERS) -> DataFrame:
    """Return a spend row per month and resource with a non-zero cost, dated to the first day of the month.

    Reports are monthly, so a run fully covers every month that overlaps its window.
    """
    start = col("window_start")
    end = col("window_end")
    cover_start = truncate_to_month(start)
    cover_end = when(start < end, add_months(truncate_to_month(date_sub(end, 1)), 1))
    month = parse_iso_month("request_key")
    is_in_scope = (
        ~col("status").eqNullSafe(NO_USAGE_STATUS)
        & (month >= cover_start)
        & (month < cover_end)
    )
    report_columns = [*RUN_COLUMNS, "failure", "cover_start", "cover_end"]
    resources = parsed_responses(runs, providers, _REPORT_SCHEMA).select(
        *RUN_COLUMNS,
        when(start.isNull() | end.isNull(), MISSING_WINDOW_ERROR)
        .when(is_in_scope, col("problem"))
        .alias("failure"),
        cover_start.alias("cover_start"),
        cover_end.alias("cover_end"),
        month.alias("month_start"),
        inline_outer(when(is_in_scope, col("body.resources"))),
    )
    service = coalesce(
        empty_to_null(trim_whitespace("resource_name")),
        trim_whitespace("resource_id"),
        lit(""),
    )
    cost = F.sum("billable_cost")
    return (
        resources.groupBy(*report_columns, "month_start", service.alias("service"))
        .agg(
            when(cost != 0, col("month_start")).alias("spend_date"),
            to_money(cost).alias("amount"),
        )
        .select(
            *report_columns,
            "spend_date",
            "service",
            "amount",
            lit(USD).alias("currency"),
        )
    )
