"""Jobs that recompute stored GCP and AWS spend from the raw billing rows.

Each job returns the rows it appended to ``store.restatement_log``: the row counts and amounts removed and added
per organisation, provider and month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from spendspark.concurrency import side_by_side
from spendspark.functions.dates import DayRange, daily_run_start
from spendspark.operators import aws, gcp
from spendspark.operators.grouping import union_all
from spendspark.operators.merging import summarize_replacements
from spendspark.scratch import materialize, scratch_scope
from spendspark.sinks.store import Store


def restate(
    store: Store,
    date_range: DayRange,
    gcp_export: DataFrame | None = None,
    aws_items: DataFrame | None = None,
    arrived_before: Column | None = None,
) -> DataFrame:
    """Overwrite a range of billing days for every organisation that appears in a raw table.

    Daily totals in the range are replaced by per-service rows, and days without raw rows are cleared.
    Both providers are updated in one atomic write, so an interrupted run leaves the table unchanged.
    """
    sources = [
        ("gcp", gcp_export, "export_time", gcp.daily_spend),
        ("aws", aws_items, "posted_at", aws.daily_spend),
    ]
    spend_dfs, series_key_dfs = [], []
    for provider, raw_df, arrival_col, daily_spend in sources:
        if raw_df is not None:
            arrived_df = (
                raw_df
                if arrived_before is None
                else raw_df.where(col(arrival_col) < arrived_before)
            )
            spend_dfs.append(daily_spend(arrived_df, date_range))
            series_key_dfs.append(
                raw_df.select("org_id").distinct().withColumn("provider", lit(provider))
            )
    if not spend_dfs:
        raise ValueError("give the GCP export, the AWS line items or both")
    with scratch_scope(store.spark):
        restated_spend, series_keys = side_by_side(
            store.spark,
            lambda: materialize(union_all(spend_dfs)),
            lambda: materialize(union_all(series_key_dfs)),
        )
        change_set = store.spend.replace_range(restated_spend, series_keys, date_range)
        return store.restatement_log.append(
            summarize_replacements(change_set.removed, change_set.added)
        )


def collect_gcp_month(
    store: Store, gcp_export: DataFrame, period: str | None
) -> DataFrame:
    """Overwrite GCP spend for the month ``period`` (YYYY-MM)."""
    return restate(store, DayRange.month(period), gcp_export=gcp_export)


def restate_recent(
    store: Store,
    run_date: date,
    gcp_export: DataFrame | None = None,
    aws_items: DataFrame | None = None,
) -> DataFrame:
    """Restate the previous and current month. Run daily to pick up late-arriving costs and credits.

    Only rows that arrived before the scheduled start on ``run_date`` are used, so a later rerun gives the same result.
    """
    return restate(
        store,
        DayRange.restated_on(run_date),
        gcp_export,
        aws_items,
        daily_run_start(lit(run_date)),
    )
