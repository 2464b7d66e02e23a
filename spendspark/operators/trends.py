"""Multi-year monthly spend trends."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    last_day,
    lit,
    month,
    when,
    year,
)

from spendspark.functions.dates import truncate_to_month
from spendspark.functions.money import to_money, safe_ratio
from spendspark.operators.providers import filter_known_providers
from spendspark.schemas import SERIES_KEY


def monthly_trends(spend: DataFrame, providers: DataFrame, as_of: date) -> DataFrame:
    """Return monthly spend per provider up to ``as_of``, with trailing 12-month and year-over-year metrics.

    Months without rows are omitted. Both metrics use calendar-based range frames, so a gap in the history never
    pulls in older months. An incomplete month is compared with the same days of the prior year.
    """
    day = col("spend_date")
    as_of_date = lit(as_of)
    yoy_cutoff = when(as_of_date < last_day(as_of_date), add_months(as_of_date, -12))
    comparable = when(
        (truncate_to_month(day) == truncate_to_month(yoy_cutoff)) & (day > yoy_cutoff),
        None,
    ).otherwise(col("amount"))
    monthly_totals = (
        filter_known_providers(spend.where(day <= as_of_date), providers)
        .groupBy(*SERIES_KEY, truncate_to_month(day).alias("month_start"))
        .agg(F.sum("amount").alias("amount"), F.sum(comparable).alias("comparable"))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        year("month_start") * 12 + month("month_start")
    )
    trailing_window = series_window.rangeBetween(-11, 0)
    year_ago_amount = F.sum("comparable").over(series_window.rangeBetween(-12, -12))
    return monthly_totals.select(
        *SERIES_KEY,
        "month_start",
        to_money("amount").alias("amount"),
        to_money(F.sum("amount").over(trailing_window)).alias("trailing_amount"),
        count("*").over(trailing_window).cast("int").alias("trailing_months"),
        to_money(year_ago_amount).alias("year_ago_amount"),
        safe_ratio("amount", year_ago_amount).alias("year_ratio"),
    )
