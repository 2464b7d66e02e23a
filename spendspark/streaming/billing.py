"""Streaming jobs over raw billing rows. For ``trigger_interval``, see ``batches.start_stream``.

Each batch is aggregated and added exactly once to a table of running totals. Spark does not prune
columns across ``foreachBatch``, so each stream selects its required columns up front.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, year
from pyspark.sql.streaming import StreamingQuery

from spendspark.functions.labels import JOB_LABEL
from spendspark.operators import aws, gcp
from spendspark.operators.budgets import consumption_status
from spendspark.operators.workload_views import JOB_KEYWORDS, by_job
from spendspark.operators.workloads import MAX_ITEMS_PER_DAY, compact_items
from spendspark.schemas import GROUP_DAY_KEY
from spendspark.scratch import materialize
from spendspark.sinks.store import Store
from spendspark.sinks.tables import BatchId
from spendspark.streaming.batches import start_stream


def watch_gcp_spend(
    store: Store, export: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain running totals of net cost per day and service in ``store.gcp_daily_spend``."""

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        store.gcp_daily_spend.accumulate(
            materialize(gcp.daily_spend(batch)), ["amount"], batch_id
        )

    return start_stream(
        export.select(*gcp.PRICING_COLUMNS, "service"),
        store,
        "gcp_daily_spend",
        process_batch,
        trigger_interval,
    )


def watch_job_workloads(
    store: Store,
    export: DataFrame,
    label_key: str = JOB_LABEL,
    keywords: Sequence[str] = JOB_KEYWORDS,
    items_per_day: int = MAX_ITEMS_PER_DAY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the compacted job view in ``store.workloads``.

    A late-arriving row can move an item into or out of the top N, so the full totals are kept in
    ``store.job_items`` and every day and job affected by a batch is recompacted from them.
    """

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        batch_items = materialize(by_job(batch, None, label_key, keywords))
        store.job_items.accumulate(batch_items, ["cost", "gross"], batch_id)
        affected_keys = batch_items.select(*GROUP_DAY_KEY)
        items = store.job_items.read_around(affected_keys).join(
            affected_keys, GROUP_DAY_KEY, "left_semi"
        )
        store.workloads.replace(
            materialize(compact_items(items, items_per_day)), affected_keys
        )

    return start_stream(
        export.select(*gcp.PRICING_COLUMNS, "labels", "sku"),
        store,
        "job_items",
        process_batch,
        trigger_interval,
    )


def watch_aws_budgets(
    store: Store, line_items: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track in ``store.aws_budget_status`` when each year's consumption reached its threshold and budget.

    Each batch re-evaluates only the organisations and years it has line items for, using the budgets
    in effect at processing time.
    """

    def process_batch(batch: DataFrame, batch_id: BatchId) -> None:
        batch_consumption = materialize(aws.daily_consumption(batch))
        store.aws_consumption.accumulate(batch_consumption, ["amount"], batch_id)
        affected_keys = batch_consumption.select(
            "org_id", year("usage_date").alias("budget_year")
        ).distinct()
        month_starts = explode(
            expr(
                "transform(sequence(1, 12), month -> make_date(budget_year, month, 1))"
            )
        )
        daily_totals = store.aws_consumption.read_around(
            affected_keys.withColumn("usage_date", month_starts)
        )
        budgets = store.budgets.read().join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        store.aws_budget_status.replace(
            materialize(consumption_status(daily_totals, budgets, "aws")), affected_keys
        )

    projected_items = line_items.select(
        "org_id", "usage_start_time", "record_type", "unblended_cost"
    )
    return start_stream(
        projected_items, store, "aws_consumption", process_batch, trigger_interval
    )
