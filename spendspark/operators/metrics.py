"""Summary metrics and run rates per provider, as of a single date or as monthly snapshots."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    dayofyear,
    explode,
    expr,
    lit,
    make_date,
    sort_array,
    struct,
    trunc,
    when,
    year,
)

from spendspark.functions.columns import make_struct
from spendspark.functions.dates import (
    DayRange,
    days_in_month,
    truncate_to_month,
    snapshot_dates,
)
from spendspark.functions.money import as_double, is_usd, sum_money, total
from spendspark.schemas import SERIES_KEY, SNAPSHOT_KEY


def with_as_of_dates(monthly_df: DataFrame, as_of: date, snapshots: bool) -> DataFrame:
    """Add an ``as_of`` column. With ``snapshots``, also repeat each row for every earlier month-end of the year.

    The earlier dates are all month-ends, so monthly aggregates up to ``as_of`` are granular enough for
    every snapshot.
    """
    as_of_dates = explode(lit(snapshot_dates(as_of))) if snapshots else lit(as_of)
    return monthly_df.withColumn("as_of", as_of_dates)


def provider_metrics(
    spend: DataFrame,
    providers: DataFrame,
    as_of: date,
    snapshots: bool = False,
    overflow_last_month: bool = False,
) -> DataFrame:
    """Return one row of metrics per as-of date and provider with stored rows, joined to the provider dimension.

    Amounts after ``as_of`` are excluded. Currencies are never converted: ``currency`` comes from the
    provider's earliest row. Because billing data lags, the current month is averaged over the days that
    have data; the year is projected from the average spend per calendar day.

    ``overflow_last_month`` reproduces tools that subtract a month while keeping the day of month, so
    that 31 May becomes "31 April", which overflows back into May.
    """
    return provider_metrics_from_monthly(
        aggregate_monthly_service_spend(spend, as_of),
        providers,
        as_of,
        snapshots,
        overflow_last_month,
    )


def aggregate_monthly_service_spend(spend: DataFrame, as_of: date) -> DataFrame:
    """Aggregate spend by service, currency and month. Rows outside the reporting period get a null ``month_start``.

    All aggregates are fixed-width, so Spark uses hash aggregation rather than sort aggregation.
    """
    in_period = DayRange(
        date(as_of.year - 1, 12, 1), as_of + timedelta(days=1)
    ).holds_day("spend_date")
    month = when(in_period, truncate_to_month("spend_date")).alias("month_start")
    return spend.groupBy(*SERIES_KEY, month, "service", "currency").agg(
        count("*").alias("stored_rows"),
        F.sum("amount").alias("amount"),
        # Use a day-of-month bitmask to count distinct days without an extra shuffle.
        expr("bit_or(shiftleft(1L, day(spend_date)))").alias("day_bits"),
        F.min("spend_date").alias("first_date"),
    )


def provider_metrics_from_monthly(
    spend_totals: DataFrame,
    providers: DataFrame,
    as_of: date,
    snapshots: bool = False,
    overflow_last_month: bool = False,
) -> DataFrame:
    """Compute ``provider_metrics`` from the output of ``aggregate_monthly_service_spend``."""
    monthly_totals = spend_totals.groupBy(*SERIES_KEY, "month_start").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum("amount").alias("amount"),
        bit_count(bit_or("day_bits")).alias("days_with_rows"),
        F.min(struct("first_date", "service", "currency")).alias("first_row"),
    )

    month = col("month_start")
    this_month = truncate_to_month("as_of")
    last_month = add_months(this_month, -1)
    if overflow_last_month:
        last_month = truncate_to_month(date_add(last_month, dayofmonth("as_of") - 1))
    is_ytd = month.between(trunc("as_of", "year"), this_month)
    monthly_actual = make_struct(month_no=F.month(month), amount=as_double("amount"))
    spend_totals = (
        with_as_of_dates(monthly_totals.repartition(*SERIES_KEY), as_of, snapshots)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("stored_rows").alias("stored_rows"),
            F.min("first_row")["currency"].alias("currency"),
            sum_money("amount", month == this_month).alias("monthly_spend"),
            sum_money("amount", month == last_month).alias("last_month_spend"),
            sum_money("amount", is_ytd).alias("ytd"),
            F.max(when(month == this_month, col("days_with_rows"))).alias(
                "days_with_rows"
            ),
            sort_array(collect_list(when(is_ytd, monthly_actual))).alias(
                "monthly_actuals"
            ),
        )
        .withColumn(
            "last_month_avg_daily",
            as_double("last_month_spend") / days_in_month(last_month),
        )
    )
    return _with_run_rates(spend_totals.join(providers, "provider")).drop(
        "last_month_spend", "days_with_rows"
    )


def _with_run_rates(spend_totals: DataFrame) -> DataFrame:
    month_days = days_in_month("as_of")
    month_spend = as_double("monthly_spend")
    ytd = as_double("ytd")
    # A monthly invoice covers the whole month as soon as it is dated, so treat the month as fully elapsed.
    days_elapsed = when(col("monthly_billed"), month_days).otherwise(
        coalesce("days_with_rows", dayofmonth("as_of"))
    )
    mtd_daily_rate = month_spend / days_elapsed
    ytd_daily_rate = ytd / dayofyear("as_of")
    is_partial_month = days_elapsed < month_days
    projected_month = when(is_partial_month, mtd_daily_rate * month_days).otherwise(
        month_spend
    )
    days_remaining = datediff(make_date(year("as_of"), lit(12), lit(31)), "as_of")
    return spend_totals.withColumns(
        {
            "days_in_month": month_days,
            "days_elapsed_in_month": days_elapsed,
            "partial_month": is_partial_month,
            "current_month_avg_daily": mtd_daily_rate,
            "monthly_projected": projected_month,
            "yearly_based_on_this_month": projected_month * 12,
            "daily_avg_over_one_year": month_spend / month_days * 12 / 365,
            "daily_rate": ytd_daily_rate,
            "days_remaining_in_year": days_remaining,
            "burn_rate_31_dec": ytd + ytd_daily_rate * days_remaining,
        }
    )


def portfolio_aggregates() -> dict[str, Column]:
    """Return the expressions that aggregate ``budgets.budget_outlook`` across providers.

    Amounts are summed only for providers that bill in USD; alerts are counted regardless of currency.
    """
    billed_in_usd = is_usd("currency")
    return {
        "monthly_spend": sum_money("monthly_spend", billed_in_usd),
        "ytd": sum_money("ytd", billed_in_usd),
        "burn_rate_31_dec": total("burn_rate_31_dec", billed_in_usd),
        "projected_year_total": total("projected_year_total", billed_in_usd),
        "annual_budget": sum_money("annual_budget", billed_in_usd),
        "alert_count": count_if("budget_alert").cast("int"),
    }


def portfolio_totals(outlook: DataFrame) -> DataFrame:
    """Compute ``portfolio_aggregates`` for each organisation and as-of date."""
    return outlook.groupBy("org_id", "as_of").agg(
        *(value.alias(name) for name, value in portfolio_aggregates().items())
    )
