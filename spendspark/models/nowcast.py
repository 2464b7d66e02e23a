"""Estimate the final cost of recent days, accounting for late-arriving GCP billing data."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, get, greatest, least, lit

from spendspark.functions.dates import DayRange, start_of_day, shift_month
from spendspark.functions.money import from_micros, safe_ratio, sum_micros, to_micros
from spendspark.operators.gcp import BILLING_ZONE, billing_day


def compute_arrival_curve(charges: DataFrame, num_days: int) -> list[float | None]:
    """Return the cumulative fraction of cost that has arrived at each age from 0 to ``num_days`` - 1 days.

    Delays are capped at ``num_days`` before aggregation, so at most ``num_days`` + 1 rows are collected.
    """
    delay = least(
        greatest(datediff(billing_day("export_time"), billing_day()), lit(0)),
        lit(num_days),
    )
    cost_by_delay = dict(
        charges.groupBy(delay).agg(F.sum(from_micros(to_micros("cost")))).collect()
    )
    total_cost = sum(cost_by_delay.values())
    cumulative_costs = accumulate(cost_by_delay.get(age, 0) for age in range(num_days))
    return [
        float(cost / total_cost) if total_cost else None for cost in cumulative_costs
    ]


def nowcast(
    export: DataFrame, as_of: date, settled_before: date | None = None
) -> DataFrame:
    """Estimate final daily list cost for the previous and current month as known cost over expected completeness.

    Completeness is estimated from all organisations' usage before ``settled_before``, which by default
    allows one extra month for billing data to settle. Rows that arrive after ``as_of`` are ignored.
    """
    recent_range = DayRange.restated_on(as_of)
    known_charges = export.where(
        (col("cost") > 0)
        & (col("export_time") < start_of_day(recent_range.end, BILLING_ZONE))
    )
    is_settled = col("usage_start_time") < start_of_day(
        settled_before or shift_month(recent_range.start, -1), BILLING_ZONE
    )
    arrival_curve = lit(
        compute_arrival_curve(known_charges.where(is_settled), recent_range.days)
    ).cast("array<double>")
    return (
        known_charges.where(
            recent_range.holds_instant("usage_start_time", BILLING_ZONE)
        )
        .groupBy("org_id", billing_day().alias("usage_date"))
        .agg(sum_micros(to_micros("cost")).alias("known_cost"))
        .withColumn(
            "completeness", get(arrival_curve, datediff(lit(as_of), "usage_date"))
        )
        .withColumn("estimated_cost", safe_ratio("known_cost", "completeness"))
    )
