"""Spend forecast based on each provider's linear trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    sequence,
    size,
    struct,
    weekday,
)

from spendspark.functions.columns import collect_ordered_list
from spendspark.functions.dates import DayRange, truncate_to_month
from spendspark.functions.money import as_double, total
from spendspark.operators.series import daily_totals
from spendspark.schemas import SERIES_KEY


def forecast_seasonal_spend(
    spend: DataFrame, providers: DataFrame, as_of: date, min_per_weekday: int = 4
) -> DataFrame:
    """Forecast the rest of the year by month, using a least-squares fit with one slope and seven weekday intercepts.

    The fit has a closed form: the slope is pooled from the per-weekday regressions, and each weekday's line passes
    through its mean. Series with too few observations for any weekday are excluded. Daily predictions are floored at 0.
    """
    x = datediff("spend_date", lit(as_of))
    y = as_double("amount")
    weekday_stats = (
        daily_totals(spend.where(col("spend_date") <= as_of), providers)
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, weekday("spend_date").alias("weekday"))
        .agg(
            count("*").alias("days"),
            struct(avg(x).alias("x"), avg(y).alias("y")).alias("mean"),
            regr_sxy(y, x).alias("sxy"),
            regr_sxx(y, x).alias("sxx"),
        )
    )
    models = (
        weekday_stats.where(col("days") >= max(min_per_weekday, 2))
        .groupBy(*SERIES_KEY)
        .agg(
            (F.sum("sxy") / F.sum("sxx")).alias("daily_trend"),
            F.sum("days").cast("int").alias("training_days"),
            collect_ordered_list("mean", "weekday").alias("means"),
        )
        .where(size("means") == 7)
    )
    days_ahead = col("days_ahead")
    forecast_date = date_add(lit(as_of), days_ahead)
    weekday_mean = get("means", weekday(forecast_date))
    prediction = greatest(
        weekday_mean["y"] + col("daily_trend") * (days_ahead - weekday_mean["x"]),
        lit(0.0),
    )
    return (
        models.withColumn(
            "days_ahead",
            explode(sequence(lit(0), lit(DayRange.rest_of_year(as_of).days))),
        )
        .groupBy(*SERIES_KEY, truncate_to_month(forecast_date).alias("month_start"))
        .agg(
            total(prediction, days_ahead > 0).alias("forecast"),
            F.max("daily_trend").alias("daily_trend"),
            F.max("training_days").alias("training_days"),
        )
    )
