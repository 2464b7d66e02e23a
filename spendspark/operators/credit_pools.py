"""Donated credits: drawdown, expiry and projected exhaustion date for each pool of grants.

A pool is all grants for one organisation, provider and unit. Units are never converted; a missing unit defaults to USD.
"""

import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    least,
    lit,
    sort_array,
    when,
    year,
)

from spendspark.functions.columns import make_struct
from spendspark.functions.dates import DayRange, to_local_date
from spendspark.functions.money import (
    USD,
    as_double,
    from_micros,
    to_money,
    sum_money,
    to_micros,
)
from spendspark.functions.text import default_if_empty
from spendspark.operators import gcp
from spendspark.operators.grouping import union_all
from spendspark.schemas import MONEY, SERIES_KEY
from spendspark.shipping import ship_package

POOL_KEY = [*SERIES_KEY, "unit"]

_EVENT_COLUMNS = [*SERIES_KEY, "currency", "spend_date", "amount"]
_AMOUNT_TYPE = pa.decimal128(28, 10)
_LEDGER_TYPE = pa.struct(
    {
        "drawn": _AMOUNT_TYPE,
        "balance": _AMOUNT_TYPE,
        "uncovered": _AMOUNT_TYPE,
        "day_zero": pa.date32(),
    }
)


def extract_billed_credits(gcp_export: DataFrame, aws_items: DataFrame) -> DataFrame:
    """Extract billed donated credits (GCP promotions and AWS credits) as spend rows, usually with negative amounts."""
    promotions = gcp_export.select(
        "org_id", "usage_start_time", inline("credits")
    ).where("type = 'PROMOTION'")
    gcp_credits = promotions.select(
        "org_id",
        lit("gcp"),
        lit(USD),
        gcp.billing_day(),
        from_micros(to_micros("amount")),
    )
    credit_items = aws_items.where(col("record_type") == "Credit")
    aws_credits = credit_items.select(
        "org_id",
        lit("aws"),
        "currency",
        to_local_date("usage_start_time"),
        "unblended_cost",
    )
    return gcp_credits.union(aws_credits).toDF(*_EVENT_COLUMNS)


class _CreditPool:
    """A pool's remaining grant balances, keyed by last valid day. The earliest-expiring grant is used first."""

    def __init__(self) -> None:
        self.left: Counter[date] = Counter()
        self.drawn = self.uncovered = Decimal(0)

    def expire(self, today: date) -> None:
        while self.left and min(self.left) < today:
            del self.left[min(self.left)]

    def draw(self, amount_due: Decimal) -> None:
        """Deduct ``amount_due`` from the active grants. Any shortfall stays uncovered, even after later grants."""
        while amount_due and self.left:
            earliest_expiry = min(self.left)
            deducted = min(amount_due, self.left[earliest_expiry])
            amount_due, self.drawn = amount_due - deducted, self.drawn + deducted
            self.left[earliest_expiry] -= deducted
            if not self.left[earliest_expiry]:
                del self.left[earliest_expiry]
        self.uncovered += amount_due

    def day_zero(self, today: date, daily_rate: Fraction) -> date | None:
        """Return the first date on or after ``today`` that ends with no valid credit, or None if past ``date.max``."""
        covered_days, days_left = Fraction(0), 0
        for expires_on, amount in sorted(self.left.items()):
            valid_days = (expires_on - today).days
            depletion_days = (
                covered_days + Fraction(amount) / daily_rate
                if daily_rate > 0
                else math.inf
            )
            covered_days, days_left = (
                (depletion_days, math.ceil(depletion_days))
                if depletion_days <= valid_days
                else (valid_days, valid_days + 1)
            )
        return (
            today + timedelta(days_left)
            if days_left <= (date.max - today).days
            else None
        )


def _compute_ledger(events: list[dict], ytd_spend: Decimal, as_of: date) -> tuple:
    """Replay one pool's grant and usage events in date order. Only grant events have an expiry date."""
    pool = _CreditPool()
    daily_rate = Fraction(ytd_spend) / DayRange.year_to_date(as_of).days
    for event in events:
        pool.expire(event["day"])
        if event["expires_on"]:
            pool.left[event["expires_on"]] += event["amount"]
        else:
            pool.draw(event["amount"])
    pool.expire(as_of)
    return (
        pool.drawn,
        pool.left.total(),
        pool.uncovered,
        pool.day_zero(as_of, daily_rate),
    )


def _ledger_column(events: Column, ytd_spend: Column, as_of: date) -> Column:
    @arrow_udf(
        f"struct<drawn: {MONEY}, balance: {MONEY}, uncovered: {MONEY}, day_zero: date>"
    )
    def replay_events(pools: pa.Array, ytd_totals: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_ledger(pool.as_py(), ytd.as_py(), as_of)
                for pool, ytd in zip(pools, ytd_totals)
            ],
            _LEDGER_TYPE,
        )

    return replay_events(events, ytd_spend)


def compute_pool_runway(
    spend: DataFrame, credits: DataFrame, grants: DataFrame, as_of: date
) -> DataFrame:
    """Compute each pool's ledger through ``as_of``, and ``day_zero``, the first date from then that ends with no credit.

    Positive daily spend draws down the grants valid on that day. ``granted`` therefore splits into ``drawn``,
    ``expired`` and ``balance``, and any shortfall is ``uncovered``. Future spend is projected at the year-to-date
    ``daily_rate``, and ``warning`` is set when ``day_zero`` falls in the current year. The sum of ``credits`` is
    returned as ``billed_credits`` so the ledger can be reconciled with the bills. Grants are deduplicated, and
    count only if they are positive and valid on at least one day up to ``as_of``.
    """
    ship_package(spend.sparkSession)
    expiry = least("expires_on", lit(date.max))
    ytd_range = DayRange.year_to_date(as_of)
    valid_grants = grants.distinct().where(
        (col("amount") > 0) & (expiry >= col("granted_on"))
    )
    events_by_kind = {
        "grant": valid_grants.withColumnRenamed("granted_on", "spend_date").select(
            *_EVENT_COLUMNS, expiry.alias("expires_on")
        ),
        "usage": spend.select(*_EVENT_COLUMNS),
        "billed": credits.select(*_EVENT_COLUMNS),
    }
    kind, day = col("kind"), col("spend_date")
    events = (
        union_all(
            df.withColumn("kind", lit(name)) for name, df in events_by_kind.items()
        )
        .where(day <= as_of)
        .groupBy(
            *SERIES_KEY,
            default_if_empty("currency", USD).alias("unit"),
            "spend_date",
            "kind",
            "expires_on",
        )
        .agg(sum_money("amount").alias("amount"))
    )
    event = make_struct(day=day, kind=kind, expires_on="expires_on", amount="amount")
    pools = events.groupBy(*POOL_KEY).agg(
        sum_money("amount", kind == "grant").alias("granted"),
        sum_money("amount", kind == "billed").alias("billed_credits"),
        sum_money("amount", (kind == "usage") & ytd_range.holds_day(day)).alias("ytd"),
        sort_array(
            collect_list(when((kind != "billed") & (col("amount") > 0), event))
        ).alias("events"),
    )
    with_ledger = pools.where("granted > 0").withColumn(
        "ledger", _ledger_column(col("events"), col("ytd"), as_of)
    )
    return with_ledger.select("*", "ledger.*").select(
        *POOL_KEY,
        "granted",
        "drawn",
        to_money(col("granted") - col("drawn") - col("balance")).alias("expired"),
        "balance",
        "uncovered",
        (as_double("ytd") / ytd_range.days).alias("daily_rate"),
        "day_zero",
        year("day_zero").eqNullSafe(as_of.year).alias("warning"),
        "billed_credits",
    )
