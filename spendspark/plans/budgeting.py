"""Jobs that set budgets and check spend against them."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from spendspark.functions.dates import DayRange
from spendspark.operators.budgets import (
    build_alert_digest,
    budget_outlook,
    validate_requests,
    select_key_metrics,
    requests_to_budgets,
)
from spendspark.operators.grouping import get_latest_per_key, union_all
from spendspark.operators.merging import drop_stale_rows
from spendspark.schemas import BUDGET_KEY
from spendspark.scratch import materialize, scratch_scope
from spendspark.sinks.store import Store

REQUEST_ORDER_COLUMNS = ["requested_at", "request_id"]


def apply_budget_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Upsert budgets from the latest valid request for each provider and year. Other budgets are unchanged.

    A late or redelivered request never overwrites a newer one. Returns the rows appended to
    ``store.refused_budgets``: the invalid requests, with the rejection reason.
    """
    validated = validate_requests(requests, store.providers)
    with scratch_scope(store.spark):
        latest = materialize(
            get_latest_per_key(
                requests_to_budgets(validated), BUDGET_KEY, REQUEST_ORDER_COLUMNS
            )
        )
        updates = drop_stale_rows(
            latest, store.last_requests.read(), BUDGET_KEY, REQUEST_ORDER_COLUMNS
        )
        store.last_requests.upsert(updates, BUDGET_KEY)
        store.budgets.upsert(updates, BUDGET_KEY)
    return store.refused_budgets.append(validated.where(isnotnull("reason")).distinct())


def load_budget_outlook(store: Store, as_of: date) -> DataFrame:
    """Compute ``operators.budgets.budget_outlook`` from the store's tables."""
    return budget_outlook(
        store.spend.read(), store.budgets.read(), store.providers, as_of
    )


def enqueue_alerts(
    store: Store, as_of: date, outlook: DataFrame | None = None
) -> DataFrame:
    """Write one message per organisation with alerts to ``store.outbox``, and return the messages for ``as_of``.

    Existing messages for that date are overwritten, so a rerun creates no duplicates. Nothing is sent. Pass
    ``outlook`` to reuse an existing ``load_budget_outlook`` result.
    """
    with scratch_scope(store.spark):
        messages = build_alert_digest(
            load_budget_outlook(store, as_of) if outlook is None else outlook
        )
        store.outbox.replace_where(materialize(messages), col("as_of") == as_of)
    return store.outbox.read().where(col("as_of") == as_of)


def refresh_figures(
    store: Store, as_of: date, loaded_keys: DataFrame | None = None
) -> None:
    """Refresh the ``as_of`` rows of ``store.figures`` and ``store.outbox``.

    If they were up to date before a load, pass the loaded ``org_id`` and ``provider`` pairs as ``loaded_keys``
    to refresh incrementally. Only those organisations' year-to-date spend is then used.
    """
    spend = (
        store.spend.read()
        if loaded_keys is None
        else _load_outlook_spend(store, as_of, loaded_keys)
    )
    outlook = budget_outlook(spend, store.budgets.read(), store.providers, as_of)
    with scratch_scope(store.spark):
        outlook = materialize(
            select_key_metrics(
                outlook, "as_of", "display_name", "sort_order", "annual_budget"
            )
        )
        for table, df in (
            (store.figures, outlook),
            (store.outbox, build_alert_digest(outlook)),
        ):
            if loaded_keys is None:
                table.replace_where(df, col("as_of") == as_of)
            else:
                table.replace(df, outlook.select("org_id", "as_of"))


def _load_outlook_spend(store: Store, as_of: date, loaded_keys: DataFrame) -> DataFrame:
    ytd_spend = store.spend.read(DayRange.year_to_date(as_of)).join(
        loaded_keys, "org_id", "left_semi"
    )
    # Add a zero-amount placeholder so a new provider is reported even if all its loaded rows are from other years.
    return union_all(
        [
            ytd_spend,
            loaded_keys.withColumns({"spend_date": lit(as_of), "amount": lit(0)}),
        ]
    )
