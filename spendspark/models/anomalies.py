"""Detect spikes in daily spend relative to a rolling baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    shiftright,
    size,
    sort_array,
    transform,
    unix_date,
)

from spendspark.functions.money import as_double
from spendspark.operators.series import daily_totals
from spendspark.schemas import DAY_KEY, SERIES_KEY


def _doubled_median(sorted_col: str) -> Column:
    """Return twice the median of a sorted array. Skipping the division keeps the decimals exact."""
    length = size(sorted_col)
    return get(sorted_col, shiftright(length - 1, 1)) + get(
        sorted_col, shiftright(length, 1)
    )


def detect_spend_spikes(
    spend: DataFrame,
    providers: DataFrame,
    baseline_days: int = 28,
    min_points: int = 14,
    mad_threshold: float = 5,
) -> DataFrame:
    """Return days more than ``mad_threshold`` median absolute deviations (MADs) above the trailing median.

    Using medians prevents an earlier spike from masking the next one. Missing days do not count as data
    points, and nothing is flagged if the baseline has too few points or a MAD of zero.
    """
    baseline_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date("spend_date"))
        .rangeBetween(-baseline_days, -1)
    )
    median_x2 = col("median_x2")
    mad_x4 = col("spread_x4")
    excess_x4 = (col("amount") * 2 - median_x2) * 2
    # Each sorted array goes through explode, so that filter pushdown cannot duplicate the sorts.
    deviations = sort_array(
        transform("baseline", lambda amount: F.abs(amount * 2 - median_x2))
    )
    return (
        daily_totals(spend, providers)
        .withColumn("recent", collect_list("amount").over(baseline_window))
        .where(size("recent") >= min_points)
        .withColumn("baseline", explode(array(sort_array("recent"))))
        .withColumn("median_x2", _doubled_median("baseline"))
        .where(excess_x4 > 0)
        .withColumn("deviations", explode(array(deviations)))
        .withColumn("spread_x4", _doubled_median("deviations"))
        .where((mad_x4 > 0) & (excess_x4 > mad_x4 * mad_threshold))
        .select(
            *DAY_KEY,
            "amount",
            (as_double(median_x2) / 2).alias("baseline_median"),
            (as_double(mad_x4) / 4).alias("baseline_spread"),
            (as_double(excess_x4) / as_double(mad_x4)).alias("score"),
        )
    )
