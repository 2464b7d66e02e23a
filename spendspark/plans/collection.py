"""Jobs that apply saved collector runs to the spend table.

The result is equivalent to applying the runs sequentially in start order. No loop is needed, because this
reduces to last-write-wins: each day or month takes its rows from the latest successful run that covers it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from spendspark.concurrency import side_by_side
from spendspark.functions.dates import truncate_to_month
from spendspark.functions.money import sum_money, total
from spendspark.operators.aws import DEFAULT_METRIC
from spendspark.operators.grouping import get_latest_per_key, union_all
from spendspark.operators.merging import ChangeSet, drop_stale_rows
from spendspark.schemas import DAY_KEY, SERIES_KEY, SPEND_COLUMNS
from spendspark.scratch import materialize, scratch_scope
from spendspark.sinks.store import Store
from spendspark.sources.collectors import aws_pages, digitalocean, fastly, ibm
from spendspark.sources.collectors.responses import (
    RUN_COLUMNS,
    RUN_ORDER,
    get_run_outcomes,
)

API_PROVIDERS = ("aws", "digitalocean", *ibm.PROVIDERS, "fastly")

# Runs for these providers cover whole months; runs for the others cover individual days.
MONTHLY_PROVIDERS = ("digitalocean", *ibm.PROVIDERS)

# Runs for these providers upsert daily totals and leave the day's other rows unchanged.
UPSERT_PROVIDERS = ("fastly",)


class CollectionReport(NamedTuple):
    """Each run with its ``failure``, if any, and per-provider counts of rows removed, added and updated."""

    runs: DataFrame
    changes: DataFrame


def collect_runs(
    store: Store,
    runs: DataFrame,
    providers: Sequence[str] = API_PROVIDERS,
    metric: str = DEFAULT_METRIC,
    include_preview: bool = True,
    incremental: bool = False,
) -> CollectionReport:
    """Overwrite the periods covered by successful runs of ``providers`` with their rows. Failed runs change no spend.

    ``metric`` applies to AWS and ``include_preview`` to DigitalOcean. Use ``incremental`` when runs arrive
    across several calls, possibly out of order: runs in ``store.run_log`` are then skipped, and an older run cannot
    overwrite a newer one. To support this, the store tracks the latest run for each period in both modes.
    """
    with scratch_scope(store.spark):
        if incremental:
            runs = store.run_log.unlisted(
                runs.where(col("provider").isin(*providers)), ["run_id"]
            )
        entries = materialize(_entries(runs, providers, metric, include_preview))
        latest_runs = materialize(_latest_run_per_period(entries))
        if incremental:
            latest_runs = drop_stale_rows(
                latest_runs,
                store.last_runs.read_around(latest_runs),
                DAY_KEY,
                RUN_ORDER,
            )
        changes, _ = side_by_side(
            store.spark,
            lambda: _apply(store, entries, latest_runs),
            lambda: store.last_runs.upsert(latest_runs, DAY_KEY),
        )
        return CollectionReport(
            store.run_log.append(get_run_outcomes(entries)), changes
        )


def collector_health(store: Store) -> DataFrame:
    """Return successful and failed run counts and stored spend totals per organisation and collector."""
    is_successful = isnull("failure")
    run_stats = (
        get_latest_per_key(store.run_log.read(), ["run_id"], ["logged_at"])
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(is_successful).alias("runs_ok"),
            count_if(~is_successful).alias("runs_failed"),
            F.max(when(is_successful, col("started_at"))).alias("last_ok_at"),
        )
    )
    grouped_spend = (
        store.spend.read()
        .where(col("provider").isin(*API_PROVIDERS))
        .groupBy(*SERIES_KEY)
    )
    spend_stats = grouped_spend.agg(
        count("*").alias("stored_rows"), sum_money("amount").alias("stored_amount")
    )
    return run_stats.join(spend_stats, SERIES_KEY, "left").fillna(
        0, ["stored_rows", "stored_amount"]
    )


def _entries(
    runs: DataFrame, providers: Sequence[str], metric: str, include_preview: bool
) -> DataFrame:
    if not providers or not set(providers) <= set(API_PROVIDERS):
        raise ValueError(
            f"providers must be some of {', '.join(API_PROVIDERS)}, not {providers!r}"
        )
    entry_dfs = []
    if "aws" in providers:
        entry_dfs.append(aws_pages.parse_entries(runs, metric))
    if "digitalocean" in providers:
        entry_dfs.append(digitalocean.entries(runs, include_preview))
    if ibm_providers := [
        provider for provider in ibm.PROVIDERS if provider in providers
    ]:
        entry_dfs.append(ibm.entries(runs, ibm_providers))
    if "fastly" in providers:
        entry_dfs.append(fastly.entries(runs))
    return union_all(entry_dfs)


def _replacement_period() -> Column:
    """Return the start date of the period (day or month) in which a spend row is overwritten."""
    return when(
        col("provider").isin(*MONTHLY_PROVIDERS), truncate_to_month("spend_date")
    ).otherwise(col("spend_date"))


def _latest_run_per_period(entries: DataFrame) -> DataFrame:
    """Return the latest successful run for each covered period, keyed by the period's start date."""
    first_day = col("cover_start")
    last_day = date_sub("cover_end", 1)
    coverage = (
        entries.select(*RUN_COLUMNS, "failure", "cover_start", "cover_end")
        .distinct()
        .withColumn("failures", count("failure").over(Window.partitionBy("run_id")))
        .where((col("failures") == 0) & (first_day <= last_day))
    )
    months = sequence(first_day, last_day, expr("interval 1 month"))
    periods = when(col("provider").isin(*MONTHLY_PROVIDERS), months).otherwise(
        sequence(first_day, last_day)
    )
    return get_latest_per_key(
        coverage.select(*RUN_COLUMNS, explode(periods).alias("spend_date")),
        DAY_KEY,
        RUN_ORDER,
    )


def _apply(store: Store, entries: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Overwrite each period in ``latest_runs`` with the rows from its run, and log the change counts."""
    run_periods = latest_runs.select("run_id", col("spend_date").alias("period"))
    latest_entries = entries.withColumn("period", _replacement_period()).join(
        run_periods, ["run_id", "period"], "left_semi"
    )
    change_set = store.spend.replace(
        materialize(latest_entries.select(*SPEND_COLUMNS)),
        latest_runs.select(*DAY_KEY),
        only=~col("provider").isin(*UPSERT_PROVIDERS) | (col("service") == ""),
        compare={"spend_date": _replacement_period()},
    )
    return store.collection_log.append(_count_changes(change_set))


def _count_changes(change_set: ChangeSet) -> DataFrame:
    """Count the net changes across all runs. Upserting an existing day counts as updated, not removed and added."""
    changed_rows = union_all(
        [
            change_set.removed.withColumn("old", lit(1)),
            change_set.added.withColumn("new", lit(1)),
        ]
    )
    daily_counts = changed_rows.groupBy(*DAY_KEY).agg(
        count("old").alias("old"), count("new").alias("new")
    )
    updated = total(least("old", "new"), col("provider").isin(*UPSERT_PROVIDERS))
    return daily_counts.groupBy(*SERIES_KEY).agg(
        (total("old") - updated).alias("removed"),
        (total("new") - updated).alias("added"),
        updated.alias("updated"),
    )
