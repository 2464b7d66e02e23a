"""Daily, weekly and monthly spend series per provider.

Each window partition covers a single series, so its size is bounded by the number of calendar periods.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    dayofmonth,
    dayofyear,
    explode,
    greatest,
    inline,
    lag,
    last_day,
    least,
    lit,
    make_date,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    year,
)

from spendspark.functions.columns import make_struct
from spendspark.functions.dates import (
    DayRange,
    days_in_month,
    truncate_to_month,
    week_end,
)
from spendspark.functions.money import as_double, is_usd, sum_money
from spendspark.operators.metrics import with_as_of_dates
from spendspark.operators.providers import filter_known_providers
from spendspark.schemas import DAY_KEY, MONEY, SERIES_KEY, SNAPSHOT_KEY


def daily_totals(spend: DataFrame, providers: DataFrame) -> DataFrame:
    """Sum ``amount`` per day for daily-billed providers. Days without rows are omitted."""
    daily_billed_spend = filter_known_providers(spend, providers, monthly_billed=False)
    return daily_billed_spend.groupBy(*DAY_KEY).agg(sum_money("amount").alias("amount"))


def monthly_forecast_array() -> Column:
    """Build a 12-month array for a ``provider_metrics`` row: actuals plus the daily rate for future days."""

    def sum_actuals(first_month: Column, last_month: Column) -> Column:
        in_range = F.filter(
            "monthly_actuals",
            lambda month: month["month_no"].between(first_month, last_month),
        )
        return aggregate(in_range, lit(0.0), lambda acc, month: acc + month["amount"])

    def forecast_month(month_no: Column) -> Column:
        month_end = last_day(make_date(year("as_of"), month_no, lit(1)))
        days_ahead = greatest(datediff(month_end, "as_of"), lit(0))
        return make_struct(
            month_no=month_no,
            amount=sum_actuals(month_no, month_no)
            + col("daily_rate") * least(days_ahead, dayofmonth(month_end)),
            cumulative=sum_actuals(lit(1), month_no) + col("daily_rate") * days_ahead,
            is_forecast=days_ahead > 0,
        )

    return transform(sequence(lit(1), lit(12)), forecast_month)


def monthly_forecast(metrics: DataFrame) -> DataFrame:
    """Explode each ``provider_metrics`` row into 12 months. December's cumulative is the projected year-end spend."""
    return metrics.select(*SNAPSHOT_KEY, inline(monthly_forecast_array()))


def provider_comparison(outlook: DataFrame) -> DataFrame:
    """Return cumulative spend from ``budget_outlook`` on two comparable scales: percent of budget and USD."""
    budget = as_double("annual_budget")
    cumulative = col("cumulative")
    points = outlook.select(
        *SNAPSHOT_KEY, "currency", "annual_budget", inline(monthly_forecast_array())
    ).withColumns(
        {
            "budget": 100 * cumulative / budget,
            "usd": when(is_usd("currency"), cumulative),
            "monthly_budget": budget / 12,
        }
    )
    id_cols = [*SNAPSHOT_KEY, "month_no", "monthly_budget"]
    return points.unpivot(
        id_cols, ["budget", "usd"], "chart_mode", "path_value"
    ).dropna(subset="path_value")


def weekly_spend(
    spend: DataFrame, providers: DataFrame, as_of: date, snapshots: bool = False
) -> DataFrame:
    """Return this year's weekly (Saturday to Friday) and cumulative totals for daily-billed providers."""
    partial_sums = (
        filter_known_providers(spend, providers, monthly_billed=False)
        .where(DayRange.year_to_date(as_of).holds_day("spend_date"))
        .groupBy(
            *SERIES_KEY,
            truncate_to_month("spend_date").alias("month_start"),
            week_end("spend_date").alias("week_end"),
        )
        .agg(F.sum("amount").alias("amount"))
    )
    return _aggregate_weeks(
        partial_sums.repartition(*SERIES_KEY), as_of, snapshots, MONEY
    )


def amortized_weekly_spend(
    spend: DataFrame, providers: DataFrame, as_of: date, snapshots: bool = False
) -> DataFrame:
    """Like ``weekly_spend``, for monthly-billed providers: each invoice is amortized evenly over its month's days."""
    invoices = (
        filter_known_providers(spend, providers, monthly_billed=True)
        .where(DayRange.year_to_date(as_of).holds_day("spend_date"))
        .groupBy(*SERIES_KEY, truncate_to_month("spend_date").alias("month_start"))
        .agg(F.sum("amount").alias("invoiced"))
        .where(col("invoiced") != 0)
    )
    elapsed_days = sequence("month_start", least(last_day("month_start"), lit(as_of)))
    daily_amounts = (
        invoices.repartition(*SERIES_KEY)
        .withColumn("day", explode(elapsed_days))
        .withColumns(
            {
                "week_end": week_end("day"),
                "amount": as_double("invoiced") / days_in_month("month_start"),
            }
        )
    )
    return _aggregate_weeks(daily_amounts, as_of, snapshots, "double")


def _aggregate_weeks(
    amounts: DataFrame, as_of: date, snapshots: bool, amount_type: str
) -> DataFrame:
    """Aggregate amounts into weeks for each as-of date. Each input row must fall within one month and one week.

    Each week is aggregated once and reused across as-of dates. If a week spans two months, the month-end
    snapshot inside it includes only the earlier month's portion.
    """
    last_month = truncate_to_month("week_end")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_end")
    weeks = amounts.groupBy(*SERIES_KEY, "week_end").agg(
        F.min("month_start").alias("first_month"),
        F.sum("amount").cast(amount_type).alias("amount"),
        F.sum(when(col("month_start") < last_month, col("amount")))
        .cast(amount_type)
        .alias("part"),
    )
    weeks = weeks.withColumn(
        "cumulative", F.sum("amount").over(series_window).cast(amount_type)
    )
    weeks = weeks.withColumn("before", lag("cumulative").over(series_window))
    is_partial = col("as_of") < last_month
    partial_amount = col("part")
    prev_cumulative = col("before")
    partial_cumulative = coalesce(
        prev_cumulative + partial_amount, partial_amount, prev_cumulative
    ).cast(amount_type)
    snapshot_weeks = with_as_of_dates(weeks, as_of, snapshots).where(
        col("first_month") <= col("as_of")
    )
    return snapshot_weeks.select(
        *SNAPSHOT_KEY,
        "week_end",
        when(is_partial, partial_amount).otherwise(col("amount")).alias("amount"),
        when(is_partial, partial_cumulative)
        .otherwise(col("cumulative"))
        .alias("cumulative"),
    )


def weekly_series(
    spend: DataFrame, providers: DataFrame, as_of: date, snapshots: bool = False
) -> DataFrame:
    """Union the actual and amortized weekly spend of all providers, with amounts as doubles."""
    actuals = weekly_spend(spend, providers, as_of, snapshots)
    actuals = actuals.withColumns(
        {name: as_double(name) for name in ("amount", "cumulative")}
    )
    return actuals.unionByName(
        amortized_weekly_spend(spend, providers, as_of, snapshots)
    )


def series_means(
    points: DataFrame, kind: str, name_col: str, amount_col: str
) -> DataFrame:
    """Return the mean of each series with at least two points. Missing points are not counted as 0."""
    return (
        points.groupBy(
            "org_id", lit(kind).alias("series_kind"), col(name_col).alias("series_name")
        )
        .agg(
            count("*").alias("point_count"),
            (as_double(F.sum(amount_col)) / count("*")).alias("mean_amount"),
        )
        .where(col("point_count") >= 2)
    )


def forecast_backtest(spend: DataFrame, providers: DataFrame, as_of: date) -> DataFrame:
    """Return the mean absolute error of two daily forecasts for each month of the year before the ``as_of`` month.

    One forecast extrapolates the month-to-date daily average, the other the year-to-date daily average.
    """
    completed_months = DayRange(date(as_of.year, 1, 1), as_of.replace(day=1))
    month_key = [*SERIES_KEY, "month_start"]
    months = (
        daily_totals(spend.where(completed_months.holds_day("spend_date")), providers)
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, truncate_to_month("spend_date").alias("month_start"))
        .agg(
            sum_money("amount").alias("actual"),
            map_from_entries(collect_list(struct("spend_date", "amount"))).alias(
                "by_day"
            ),
        )
    )
    days = months.withColumn(
        "day", explode(sequence("month_start", last_day("month_start")))
    ).select(
        *month_key, "actual", "day", try_element_at("by_day", "day").alias("amount")
    )

    mtd_window = Window.partitionBy(*month_key).orderBy("day")
    ytd_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    running_totals = days.withColumns(
        {
            "days_with_rows": count("amount").over(mtd_window),
            "mtd": coalesce(as_double(F.sum("amount").over(mtd_window)), lit(0.0)),
            "ytd": coalesce(as_double(F.sum("amount").over(ytd_window)), lit(0.0)),
        }
    )
    month_length = days_in_month("day")
    mtd = col("mtd")
    month_rate_forecast = mtd / greatest("days_with_rows", lit(1)) * month_length
    year_rate_forecast = mtd + col("ytd") / dayofyear("day") * (
        month_length - dayofmonth("day")
    )
    return running_totals.groupBy(*month_key, "actual").agg(
        avg(F.abs(month_rate_forecast - as_double("actual"))).alias("month_rate_error"),
        avg(F.abs(year_rate_forecast - as_double("actual"))).alias("year_rate_error"),
    )
