"""The daily update job: collect spend, publish dashboards and reports, and enqueue alerts."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame

from spendspark.concurrency import side_by_side
from spendspark.functions.dates import DAILY_RUN_HOUR, DayRange
from spendspark.operators.budgets import select_key_metrics
from spendspark.plans.budgeting import enqueue_alerts, load_budget_outlook
from spendspark.plans.collection import collect_runs
from spendspark.plans.publishing import publish_dashboards, publish_report
from spendspark.plans.restatement import restate
from spendspark.scratch import materialize, scratch_scope
from spendspark.sinks.store import Store


def run_daily_update(
    store: Store,
    run_date: date,
    output_dir: str,
    gcp_export: DataFrame | None = None,
    collector_runs: DataFrame | None = None,
) -> DataFrame:
    """Update the spend table through ``run_date``, publish dashboards and reports, and enqueue alerts.

    GCP spend is recomputed for the previous and current month, and unprocessed collector runs are applied.
    A provider with no input, or only failed runs, keeps its existing rows and does not block the others;
    failure reasons are recorded in ``store.run_log``. Each organisation's dashboard and report are written to
    ``<output_dir>/<org_id>``.

    Every step overwrites its previous output, so an interrupted update can simply be rerun. Returns the rows
    appended to ``store.daily_log``: each provider's key metrics.
    """
    if gcp_export is not None:
        restate(store, DayRange.restated_on(run_date), gcp_export=gcp_export)
    if collector_runs is not None:
        collect_runs(store, collector_runs, incremental=True)

    generated_at = datetime.combine(run_date, time(DAILY_RUN_HOUR), timezone.utc)
    _, key_metrics = side_by_side(
        store.spark,
        lambda: publish_dashboards(store, run_date, generated_at, output_dir),
        lambda: _report_and_alert(store, run_date, output_dir),
    )
    return key_metrics


def _report_and_alert(store: Store, as_of: date, output_dir: str) -> DataFrame:
    with scratch_scope(store.spark):
        outlook = materialize(
            load_budget_outlook(store, as_of).drop("currency", "monthly_actuals")
        )
        publish_report(store, as_of, output_dir, outlook)
        enqueue_alerts(store, as_of, outlook)
        return store.daily_log.append(
            select_key_metrics(outlook, "as_of", "stored_rows")
        ).drop("as_of")
