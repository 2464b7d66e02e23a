"""Estimate the probability that a provider's spend exceeds its annual budget.

Spend for the rest of the year is forecast as the recent daily average times an unknown growth factor. The
distribution of that factor is estimated from rolling-origin forecasts (trials) with the same horizon, made
over the full history of every organisation's series and compared with actual spend. The risk is the fraction
of trials whose growth exceeded what the budget allows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    datediff,
    dayofyear,
    explode,
    floor,
    greatest,
    last_day,
    least,
    lit,
    make_date,
    sequence,
    struct,
    transform,
    when,
    year,
    zeroifnull,
)

from spendspark.functions.dates import DayRange, days_in_month, truncate_to_month
from spendspark.functions.money import as_double, safe_ratio, sum_money, total
from spendspark.operators.grouping import union_all
from spendspark.schemas import DAY_KEY, SERIES_KEY, SNAPSHOT_KEY
from spendspark.scratch import materialize

BASELINE_DAYS = 56
TRIAL_INTERVAL_DAYS = 14

# A series with no rows for this many days may have stopped, so it is compared only with other inactive series.
INACTIVITY_DAYS = 14

# Growth is binned on an asinh scale. Bins are about 1% wide: of the forecast near 0, and of the growth itself
# far from 0. The scale is unbounded, but even the largest amounts need only a few thousand bins.
GROWTH_BINS_PER_UNIT = 100

_PEER_GROUP_KEY = ["monthly_billed", "is_quiet"]


def _daily_amounts(spend: DataFrame, providers: DataFrame, as_of: date) -> DataFrame:
    """Return each series' daily amounts with their ``age`` in days before ``as_of``, prorating monthly invoices."""
    is_monthly = col("monthly_billed")
    invoice_days = when(
        is_monthly,
        sequence(
            truncate_to_month("spend_date"), least(last_day("spend_date"), lit(as_of))
        ),
    )
    return (
        spend.where(col("spend_date") <= as_of)
        .groupBy(*DAY_KEY)
        .agg(F.sum("amount").alias("billed"))
        .join(providers, "provider")
        .repartition(*SERIES_KEY)
        .withColumn("day", explode(invoice_days.otherwise(array("spend_date"))))
        .withColumns(
            {
                "age": datediff(lit(as_of), "day"),
                "amount": as_double("billed")
                / when(is_monthly, days_in_month("day")).otherwise(1),
            }
        )
    )


def _build_rolling_forecasts(daily: DataFrame, as_of: date, horizon: int) -> DataFrame:
    """Return the forecast and actual spend for each series and ``origin`` (in days before ``as_of``)."""
    age = col("age")
    lag = col("age") - col("origin")
    # Explode each day only to the trials whose baseline or horizon includes it, so cost is linear in the history.
    first_trial = greatest(
        ceil((age - horizon - BASELINE_DAYS + 1) / TRIAL_INTERVAL_DAYS), lit(0)
    )
    trials = sequence(first_trial, floor(age / TRIAL_INTERVAL_DAYS))
    origins = (
        transform(trials, lambda trial: horizon + trial * TRIAL_INTERVAL_DAYS)
        if horizon
        else array()
    )
    is_ytd = DayRange.year_to_date(as_of).holds_day("day")
    return (
        daily.withColumn("oldest", F.max("age").over(Window.partitionBy(*SERIES_KEY)))
        .withColumn("origin", explode(concat(lit([0]), origins)))
        .groupBy(*SERIES_KEY, "monthly_billed", "origin")
        .agg(
            (F.max("oldest") - col("origin") + 1).alias("known_days"),
            total("amount", lag.between(0, BASELINE_DAYS - 1)).alias("recent"),
            total("amount", lag.between(-horizon, -1)).alias("followed"),
            (count_if(lag.between(0, INACTIVITY_DAYS - 1)) == 0).alias("is_quiet"),
            total("amount", is_ytd).alias("used"),
            sum_money("billed", is_ytd & (col("day") == col("spend_date"))).alias(
                "ytd"
            ),
        )
        .withColumn(
            "forecast",
            safe_ratio("recent", least("known_days", lit(BASELINE_DAYS))) * horizon,
        )
    )


def _growth_bin(amount: Column) -> Column:
    """Return the histogram bin for the ratio of ``amount`` to the forecast, or null if nothing is forecast."""
    return floor(GROWTH_BINS_PER_UNIT * asinh(safe_ratio(amount, "forecast")))


def _build_growth_histogram(forecasts: DataFrame) -> DataFrame:
    """Return the total trial count and the count per growth bin for each of the four peer groups."""
    trials = forecasts.where(
        (col("origin") > 0)
        & (col("known_days") >= BASELINE_DAYS)
        & (col("forecast") > 0)
    )
    grouped_bins = (
        trials.groupBy(*_PEER_GROUP_KEY, _growth_bin(col("followed")).alias("growth"))
        .count()
        .groupBy(*_PEER_GROUP_KEY)
    )
    return grouped_bins.agg(
        F.sum("count").alias("trials"),
        collect_list(struct("growth", "count")).alias("steps"),
    )


def estimate_overrun_risk(
    spend: DataFrame, budgets: DataFrame, providers: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the overrun probability for each provider with a budget for this year and any spend up to ``as_of``.

    Rows after ``as_of`` are ignored. ``trials`` is the number of historical forecasts behind the probability.
    The point forecast counts as one extra trial, so the probability is defined even without any history.
    """
    horizon = DayRange.rest_of_year(as_of).days
    forecasts = materialize(
        _build_rolling_forecasts(
            _daily_amounts(spend, providers, as_of), as_of, horizon
        )
    )
    current_budgets = budgets.where(
        (col("budget_year") == as_of.year) & (col("annual_budget") > 0)
    )

    expected_total = col("used") + greatest("forecast", lit(0.0))
    trial_count = zeroifnull("trials")
    max_allowed_bin = _growth_bin(as_double("annual_budget") - col("used"))
    overrun_bins = F.filter("steps", lambda x: x["growth"] > max_allowed_bin)
    overrun_count = zeroifnull(
        aggregate(overrun_bins, lit(0).cast("bigint"), lambda acc, x: acc + x["count"])
    )
    probability = (
        overrun_count + (expected_total > col("annual_budget")).cast("int")
    ) / (trial_count + 1)
    return (
        forecasts.where(col("origin") == 0)
        .join(current_budgets, SERIES_KEY)
        .join(broadcast(_build_growth_histogram(forecasts)), _PEER_GROUP_KEY, "left")
        .select(
            *SERIES_KEY,
            "annual_budget",
            "ytd",
            expected_total.alias("expected_year_total"),
            when(col("ytd") > col("annual_budget"), 1.0)
            .otherwise(probability)
            .alias("overrun_probability"),
            trial_count.alias("trials"),
        )
    )


def backtest(
    spend: DataFrame, budgets: DataFrame, providers: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compare ``estimate_overrun_risk`` on ``dates`` in closed years with a run-rate baseline and actual outcomes."""
    risks = union_all(
        estimate_overrun_risk(spend, budgets, providers, day).withColumn(
            "as_of", lit(day)
        )
        for day in dates
    )
    annual_spend = spend.groupBy(*SERIES_KEY, year("spend_date").alias("year")).agg(
        sum_money("amount").alias("spent")
    )
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    year_total = zeroifnull("spent")
    budget = col("annual_budget")
    return (
        risks.withColumn("year", year("as_of"))
        .join(annual_spend, [*SERIES_KEY, "year"], "left")
        .select(
            *SNAPSHOT_KEY,
            "annual_budget",
            "overrun_probability",
            (as_double("ytd") / dayofyear("as_of") * days_in_year > budget).alias(
                "run_rate_overruns"
            ),
            year_total.alias("year_total"),
            (year_total > budget).alias("overran"),
        )
    )
