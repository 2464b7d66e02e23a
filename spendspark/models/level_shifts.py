"""Detect level shifts (change points) in daily spend using binary segmentation."""

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    collect_list,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from spendspark.functions.columns import make_struct
from spendspark.functions.money import as_double, to_money
from spendspark.operators.series import daily_totals
from spendspark.schemas import SERIES_KEY
from spendspark.shipping import ship_package

# Trust doubles only if a split wins by this fraction of the segment's squared error, far above rounding error.
_FLOAT_TOLERANCE = 1e-6


def _find_exact_split(
    amounts: pa.Array, candidates: list[int], gain_percent: int
) -> int | None:
    """Return the best split using exact arithmetic (earliest on ties), or None if its gain is too small."""
    values = [Fraction(amount) for amount in amounts.to_pylist()]
    size = len(values)
    prefix_sums = [0, *accumulate(values)]
    sse = sum(value * value for value in values) - prefix_sums[-1] ** 2 / size
    gains = {
        i: (size * prefix_sums[i] - i * prefix_sums[-1]) ** 2 / (size * i * (size - i))
        for i in candidates
    }
    best_split = max(candidates, key=gains.get)
    return best_split if 100 * gains[best_split] > gain_percent * sse else None


def _find_best_split(amounts: pa.Array, min_days: int, gain_percent: int) -> int | None:
    """Return the best split offset for a segment, or None. All splits are scored at once using prefix sums."""
    size = len(amounts)
    splits = np.arange(min_days, size - min_days + 1)
    if not len(splits) or len(amounts.unique()) == 1:
        return None
    values = amounts.cast(pa.float64()).to_numpy()
    centred = values - values.mean()
    sse = centred @ centred
    gains = np.cumsum(centred)[splits - 1] ** 2 * size / (splits * (size - splits))
    min_gain = sse * gain_percent / 100
    margin = _FLOAT_TOLERANCE * (sse + _FLOAT_TOLERANCE * (values @ values))
    candidates = splits[gains >= max(gains.max(), min_gain) - margin].tolist()
    if len(candidates) == 1 and gains.max() > min_gain + margin:
        return candidates[0]
    return _find_exact_split(amounts, candidates, gain_percent) if candidates else None


def _find_segment_bounds(
    amounts: pa.Array, min_days: int, gain_percent: int
) -> list[int]:
    """Return a series' sorted segment boundaries. Spark's built-in functions cannot express this recursion."""
    bounds = [0, len(amounts)]
    stack = [(0, len(amounts))]
    while stack:
        start, end = stack.pop()
        if split := _find_best_split(amounts[start:end], min_days, gain_percent):
            bounds.append(start + split)
            stack += [(start, start + split), (start + split, end)]
    return sorted(bounds)


def detect_level_shifts(
    spend: DataFrame, providers: DataFrame, min_days: int = 14, gain_percent: int = 10
) -> DataFrame:
    """Split each daily series wherever that reduces a segment's squared error by more than ``gain_percent``.

    The best split (earliest on ties) is applied repeatedly until no qualifying split leaves ``min_days`` points
    on both sides. Spark aggregates and sorts the days first, so a series has at most one point per calendar day.
    """
    ship_package(spend.sparkSession)

    @arrow_udf("array<int>")
    def segment_bounds_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_find_segment_bounds(row.values, min_days, gain_percent) for row in batch],
            pa.list_(pa.int32()),
        )

    series = (
        daily_totals(spend, providers)
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_list(struct("spend_date", "amount"))).alias("points"))
        .withColumn("bounds", segment_bounds_udf("points.amount"))
    )

    def summarize_segment(segment_no: Column) -> Column:
        start = get("bounds", segment_no - 1)
        end = get("bounds", segment_no)
        amounts = F.slice("points.amount", start + 1, end - start)
        segment_total = aggregate(
            amounts, to_money(lit(0)), lambda acc, amount: to_money(acc + amount)
        )
        return make_struct(
            segment_no=segment_no,
            first_day=get("points", start)["spend_date"],
            last_day=get("points", end - 1)["spend_date"],
            day_count=end - start,
            mean_daily=as_double(segment_total) / (end - start),
        )

    return series.select(
        *SERIES_KEY,
        inline(transform(sequence(lit(1), F.size("bounds") - 1), summarize_segment)),
    )
