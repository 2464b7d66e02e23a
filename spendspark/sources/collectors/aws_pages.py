"""Parse AWS cost API pages. Each page lists periods with either a total or groups."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    try_element_at,
    when,
    zeroifnull,
)

from spendspark.functions.dates import parse_iso_date
from spendspark.functions.money import USD
from spendspark.functions.text import parse_decimal, default_if_empty, null_to_empty
from spendspark.operators.aws import DEFAULT_METRIC
from spendspark.sources.collectors.responses import (
    MISSING_WINDOW_ERROR,
    RUN_COLUMNS,
    filter_successful_runs,
    parsed_responses,
)

# Placeholder key for period totals and for groups without a key.
MISSING_KEY_LABEL = "(none)"

_METRICS_SCHEMA = "map<string, struct<Amount: string, Unit: string>>"
_PAGE_SCHEMA = f"""struct<ResultsByTime: array<struct<
    TimePeriod: struct<Start: string, End: string>,
    Total: {_METRICS_SCHEMA},
    Groups: array<struct<Keys: array<string>, Metrics: {_METRICS_SCHEMA}>>>>>"""


def _explode_metric_cells(runs: DataFrame, metric: str) -> DataFrame:
    """Return one row per group or period total (``group_no`` 0). ``cell`` is null if the metric is missing."""
    page_columns = [
        *RUN_COLUMNS,
        "window_start",
        "window_end",
        "response_no",
        "problem",
    ]
    groups = (
        parsed_responses(runs, ["aws"], _PAGE_SCHEMA)
        .select(
            *page_columns,
            posexplode_outer("body.ResultsByTime").alias("period_index", "period"),
        )
        .select(*page_columns, "period_index", "period.*")
        .select("*", posexplode_outer("Groups").alias("group_index", "group"))
    )
    metrics = when(isnull("group_index"), col("Total")).otherwise(col("group.Metrics"))
    return groups.select(
        *page_columns,
        (col("period_index") + 1).alias("period_no"),
        zeroifnull(col("group_index") + 1).alias("group_no"),
        isnotnull("TimePeriod").alias("has_period"),
        parse_iso_date(col("TimePeriod.Start")).alias("period_start"),
        parse_iso_date(col("TimePeriod.End")).alias("period_end"),
        get("group.Keys", 0).alias("key"),
        try_element_at(metrics, lit(metric)).alias("cell"),
    ).withColumn("amount", parse_decimal(default_if_empty("cell.Amount", "0")))


def parse_cost_cells(runs: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Parse all ``metric`` values, ignoring the run's window, for ``extract_cost_rows`` and ``get_run_outcomes``."""
    amount_error = when(
        isnull("amount"), format_string("response %d has a bad amount", "response_no")
    )
    return _explode_metric_cells(runs, metric).select(
        *RUN_COLUMNS,
        coalesce("problem", amount_error).alias("failure"),
        col("response_no").alias("page_no"),
        "period_no",
        "group_no",
        "period_start",
        "period_end",
        coalesce("key", lit(MISSING_KEY_LABEL)).alias("group_key"),
        when(isnotnull("cell"), col("amount")).alias("amount"),
        null_to_empty("cell.Unit").alias("unit"),
    )


def extract_cost_rows(cells: DataFrame) -> DataFrame:
    """Return successful runs' groups and ungrouped totals that have the metric, with their position in the run."""
    position_columns = ["run_id", "page_no", "period_no", "group_no"]
    costs = (
        filter_successful_runs(cells)
        .where(isnotnull("amount"))
        .withColumn("gross", col("amount"))
    )
    return costs.select(
        *position_columns,
        "org_id",
        "period_start",
        "period_end",
        "group_key",
        "amount",
        "gross",
        "unit",
    )


def parse_entries(runs: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Return a spend row for each group in the run's window, ignoring totals. A run covers its entire window."""
    day = col("period_start")
    is_cost_group = (col("group_no") > 0) & col("has_period") & isnotnull("cell")
    is_malformed = is_cost_group & (day.isNull() | isnull("amount"))
    failure = (
        when(isnull("window_start") | isnull("window_end"), MISSING_WINDOW_ERROR)
        .when(
            is_malformed,
            format_string("response %d has a bad date or amount", "response_no"),
        )
        .otherwise(col("problem"))
    )
    return _explode_metric_cells(runs, metric).select(
        *RUN_COLUMNS,
        failure.alias("failure"),
        col("window_start").alias("cover_start"),
        col("window_end").alias("cover_end"),
        when(
            is_cost_group & (day >= col("window_start")) & (day < col("window_end")),
            day,
        ).alias("spend_date"),
        null_to_empty("key").alias("service"),
        "amount",
        default_if_empty("cell.Unit", USD).alias("currency"),
    )
