"""Label analysis of the GCP export for cost attribution. Includes all cost types, at list price."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    stack,
    when,
)

from spendspark.functions.dates import DayRange, truncate_to_month
from spendspark.functions.labels import (
    LABEL_SOURCES,
    validate_label_key,
    label_value,
    get_labels,
    resolve_label_source,
)
from spendspark.functions.money import from_micros, sum_micros, to_micros
from spendspark.functions.text import null_to_empty
from spendspark.operators.gcp import GcpFilter, billing_day
from spendspark.operators.grouping import top_n_per_group

DEFAULT_RANKING_LIMIT = 500

# Maximum relative standard error of approximate distinct counts. Each HyperLogLog sketch takes 6.5 KB.
CARDINALITY_RELATIVE_ERROR = 0.015


def with_label_columns(
    export: DataFrame, label_columns: Mapping[str, str]
) -> DataFrame:
    """Extract resource labels into columns for every export row. ``label_columns`` maps column name to label key."""
    return export.select(
        "org_id",
        "usage_start_time",
        F.col("project.id").alias("project_id"),
        when(isnotnull("cost"), from_micros(to_micros("cost"))).alias("cost"),
        *(label_value(key).alias(name) for name, key in label_columns.items()),
    )


def _entries(
    export: DataFrame,
    sources: Sequence[str],
    window: DayRange | None = None,
    projects: Sequence[str] = (),
) -> DataFrame:
    """Explode the selected label arrays into one row per export row and label entry."""
    filtered_df = export.where(GcpFilter(projects=projects).condition())
    if window:
        filtered_df = filtered_df.where(window.holds_instant("usage_start_time"))
    source_names = dict.fromkeys(resolve_label_source(source) for source in sources)
    stacked_labels = stack(
        lit(len(source_names)),
        *(col for name in source_names for col in (lit(name), get_labels(name))),
    )
    return (
        filtered_df.select(
            "org_id",
            to_micros("cost").alias("micros"),
            stacked_labels.alias("label_source", "entries"),
        )
        .select("org_id", "micros", "label_source", inline("entries"))
        .withColumn("label_key", null_to_empty("key"))
    )


def _rank_by_cost(
    entries: DataFrame, group_cols: list[str], item_col: str, limit: int
) -> DataFrame:
    costs = entries.groupBy(*group_cols, item_col).agg(
        sum_micros("micros").alias("cost"), count("*").alias("row_count")
    )
    return top_n_per_group(
        costs, group_cols, [desc("cost"), item_col], limit, "cost_rank"
    )


def rank_keys(
    export: DataFrame,
    sources: Sequence[str] = ("labels",),
    window: DayRange | None = None,
    projects: Sequence[str] = (),
    limit: int = DEFAULT_RANKING_LIMIT,
) -> DataFrame:
    """Return the top label keys by cost for each label source."""
    return _rank_by_cost(
        _entries(export, sources, window, projects),
        ["org_id", "label_source"],
        "label_key",
        limit,
    )


def rank_values(
    export: DataFrame,
    keys: Sequence[str],
    source: str = "labels",
    window: DayRange | None = None,
    projects: Sequence[str] = (),
    limit: int = DEFAULT_RANKING_LIMIT,
) -> DataFrame:
    """Return the top label values by cost for each of ``keys``."""
    entries = _entries(export, [source], window, projects).where(
        F.col("key").isin(*map(validate_label_key, keys))
    )
    values = entries.withColumn("label_value", null_to_empty("value"))
    return _rank_by_cost(values, ["org_id", "label_key"], "label_value", limit)


def estimate_cardinality(
    export: DataFrame, sources: Sequence[str] = tuple(LABEL_SOURCES)
) -> DataFrame:
    """Estimate the distinct value count of each label. Only bounded-size sketches are shuffled, not the values."""
    grouped = _entries(export, sources).groupBy("org_id", "label_source", "label_key")
    estimate = approx_count_distinct("value", CARDINALITY_RELATIVE_ERROR)
    return grouped.agg(
        count("*").alias("entry_count"), estimate.alias("value_estimate")
    )


def find_costly_instances(
    export: DataFrame, min_percent: float = 2, label_key: str = "instance"
) -> DataFrame:
    """Return the instances that account for at least ``min_percent`` of a month's total instance cost.

    At most 100 / ``min_percent`` instances can qualify, so only that many per month are joined to the
    monthly total. This is cheap enough to compute ``cost_estimate`` exactly.
    """
    month_key = ["org_id", "month_start"]
    instance_costs = (
        export.withColumn("instance", label_value(label_key))
        .where(
            (F.col("cost") > 0)
            & (F.col("instance") != "")
            & isnotnull("usage_start_time")
        )
        .groupBy(
            "org_id", truncate_to_month(billing_day()).alias("month_start"), "instance"
        )
        .agg(F.sum(to_micros("cost")).alias("micros"))
    )
    monthly_totals = instance_costs.groupBy(*month_key).agg(
        sum_micros("micros").alias("month_total")
    )
    max_candidates = math.ceil(100 / min_percent)
    return (
        top_n_per_group(
            instance_costs,
            month_key,
            [desc("micros"), "instance"],
            max_candidates,
            "cost_rank",
        )
        .join(monthly_totals, month_key)
        .select(
            *month_key,
            "instance",
            "month_total",
            from_micros("micros").alias("cost_estimate"),
        )
        .where(F.col("cost_estimate") * 100 >= F.col("month_total") * min_percent)
    )
