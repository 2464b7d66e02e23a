"""Provider-agnostic results of ad-hoc cost queries."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, when

from spendspark.functions.money import to_money, safe_ratio, sum_money
from spendspark.operators.grouping import with_row_number, with_group_totals


@dataclass(frozen=True)
class Breakdown:
    """Cost aggregated by period and group keys.

    ``rows`` has ``org_id``, ``period_start``, ``period_end``, the key columns, ``amount``, ``gross``
    and ``unit``. ``keys`` maps each key column to the original group key passed by the caller.
    """

    rows: DataFrame
    keys: dict[str, str]


def build_key_column_names(group_by: Sequence[str]) -> dict[str, str]:
    """Build a unique, sanitized column name for each group key: ``TAG:Cost Centre`` becomes ``tag_cost_centre``."""
    columns: dict[str, str] = {}
    for key in group_by:
        name = re.sub(r"[^a-z0-9]+", "_", key.strip().lower())
        while name in columns:
            name += "_"
        columns[name] = key
    return columns


def compute_shares(breakdown: Breakdown) -> DataFrame:
    """Compute the total, rank and share of each key combination across all periods, per unit.

    Shares are relative to the grand total. If credits offset the charges to under 1% of the volume
    (the sum of absolute amounts), those shares would be meaningless, so the volume is the denominator instead.
    """
    partition_keys = ["org_id", "unit"]
    keys = list(breakdown.keys)
    totals = breakdown.rows.groupBy(*partition_keys, *keys).agg(
        sum_money("amount").alias("total"), sum_money(F.abs("amount")).alias("moved")
    )
    ranked = with_row_number(
        totals, partition_keys, [desc("total"), *keys], "total_rank"
    )
    net = F.abs(to_money("grand_total"))
    volume = to_money("volume")
    denominator = when(net * 100 < volume, volume).otherwise(net)
    return with_group_totals(
        ranked, partition_keys, keys, {"grand_total": "total", "volume": "moved"}
    ).select(
        *partition_keys,
        *keys,
        "total",
        to_money("grand_total").alias("grand_total"),
        denominator.alias("denominator"),
        coalesce(100 * safe_ratio("total", denominator), lit(0.0)).alias("share_pct"),
        "total_rank",
    )
