"""Parse Fastly daily bandwidth statistics, which are tracked in gigabytes rather than a currency."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from spendspark.functions.dates import epoch_seconds_to_date, valid_date_or_null
from spendspark.functions.money import to_money
from spendspark.sources.collectors.responses import RUN_COLUMNS, parsed_responses

UNIT = "GB"
GIGABYTES_PER_BYTE = Decimal("0.000000001")

# A decimal scale of 1 in bytes corresponds to a scale of 10 in gigabytes.
_PAGE_SCHEMA = (
    "struct<data: array<struct<start_time: double, bandwidth: decimal(27,1)>>>"
)


def entries(runs: DataFrame) -> DataFrame:
    """Return daily totals, using each run's last data point for each UTC day.

    A run covers only the days it has data points for, regardless of its window.
    """
    day = valid_date_or_null(epoch_seconds_to_date(zeroifnull("point.start_time")))
    points = (
        parsed_responses(runs, ["fastly"], _PAGE_SCHEMA)
        .select(
            *RUN_COLUMNS,
            "response_no",
            "problem",
            posexplode_outer("body.data").alias("index", "point")
        )
        .withColumn("spend_date", when(isnotnull("index"), day))
    )
    timestamp_error = when(
        isnotnull("index") & isnull("spend_date"), "a start time is out of range"
    )
    last_point = F.max(struct("response_no", "index", "point.bandwidth"))
    return (
        points.groupBy(
            *RUN_COLUMNS,
            coalesce("problem", timestamp_error).alias("failure"),
            "spend_date"
        )
        .agg(
            to_money(zeroifnull(last_point["bandwidth"]) * GIGABYTES_PER_BYTE).alias(
                "amount"
            )
        )
        .withColumns(
            {
                "cover_start": col("spend_date"),
                "cover_end": date_add("spend_date", 1),
                "service": lit(""),
                "currency": lit(UNIT),
            }
        )
    )
