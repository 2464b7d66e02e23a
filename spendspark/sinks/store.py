"""Catalog of the tables that the jobs maintain under a single root directory."""

from pyspark.sql import DataFrame, SparkSession

from spendspark import schemas
from spendspark.operators.providers import standard_providers
from spendspark.operators.workloads import monthly_summaries
from spendspark.schemas import MONEY
from spendspark.sinks.tables import InputLog, LogTable, SummaryTable, Table

_WORKLOADS_SCHEMA = f"{schemas.WORKLOAD_ROWS}, is_tail boolean"
_WORKLOAD_SUMMARIES_SCHEMA = f"{schemas.WORKLOAD_ROWS}, row_count bigint"
_OUTBOX_SCHEMA = "org_id bigint, as_of date, alert_count int, message string"
_METRICS_SCHEMA = f"""
    org_id bigint, provider string, as_of date, monthly_spend {MONEY}, ytd {MONEY},
    projected_year_total double, budget_utilization double, budget_alert boolean"""
_AWS_CONSUMPTION_SCHEMA = f"org_id bigint, usage_date date, amount {MONEY}"
_BUDGET_STATUS_SCHEMA = f"""
    org_id bigint, budget_year int, annual_budget {MONEY}, consumed {MONEY}, threshold_day date, day_zero date"""
_LATEST_FILES_SCHEMA = """
    org_id bigint, provider string, spend_date date, service string,
    dropped_at timestamp, file_name string, file_id bigint"""
_LATEST_RUNS_SCHEMA = "org_id bigint, provider string, spend_date date, started_at timestamp, run_id bigint"
_LATEST_REQUESTS_SCHEMA = "org_id bigint, provider string, budget_year int, requested_at timestamp, request_id bigint"
_STATEMENTS_SCHEMA = (
    f"{_LATEST_FILES_SCHEMA}, amount {MONEY}, currency string, baseline {MONEY}"
)
_REVISIONS_SCHEMA = f"""
    org_id bigint, provider string, spend_date date, service string, version_no int, amount {MONEY}, currency string,
    amount_change {MONEY}, file_id bigint, valid_from timestamp, valid_to timestamp"""
_DAILY_LOG_SCHEMA = f"""
    org_id bigint, provider string, as_of date, stored_rows bigint, monthly_spend {MONEY}, ytd {MONEY},
    projected_year_total double, budget_utilization double, budget_alert boolean"""
_USAGE_LOG_SCHEMA = "org_id bigint, provider string, spend_date date, service string, line_count bigint, replaced_rows bigint"
_FILE_LOG_SCHEMA = """
    file_id bigint, org_id bigint, folder string, file_name string, dropped_at timestamp,
    status string, reason string, records bigint, added bigint, updated bigint"""
_RUN_LOG_SCHEMA = "run_id bigint, org_id bigint, provider string, started_at timestamp, failure string"
_COLLECTION_LOG_SCHEMA = (
    "org_id bigint, provider string, removed bigint, added bigint, updated bigint"
)
_RESTATEMENT_LOG_SCHEMA = f"""
    org_id bigint, provider string, month_start date, removed bigint, day_totals_removed bigint,
    added bigint, amount_removed {MONEY}, amount_added {MONEY}"""
_WORKLOAD_LOG_SCHEMA = "view_name string, fetched bigint, stored bigint"
_REJECTED_BUDGETS_SCHEMA = f"{schemas.BUDGET_REQUESTS}, reason string"
_REJECTED_STORE_FILES_SCHEMA = "org_id bigint, file_path string, reason string"
_STORE_IMPORTS_SCHEMA = f"""
    org_id bigint, file_path string, status string, reason string, removed bigint, added bigint,
    stored_rows bigint, stored_total {MONEY}"""


class Store:
    """All tables of one deployment. ``root`` must be reachable from every executor.

    ``providers`` is the provider dimension used by reports and defaults to the standard providers.

    New date-partitioned tables are hashed into ``org_buckets`` buckets, and a write only rewrites the buckets of the
    affected organisations. More buckets make small loads cheaper; fewer buckets make bulk loads write fewer files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        providers: DataFrame | None = None,
        org_buckets: int = 16,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._providers = providers
        self._org_buckets = org_buckets

        self.spend = self._table("spend", schemas.SPEND, "provider", "spend_date")
        self.budgets = self._table("budgets", schemas.BUDGETS, "provider")
        self.workloads = self._table(
            "workloads", _WORKLOADS_SCHEMA, "view_name", "usage_date"
        )
        self.outbox = self._table("outbox", _OUTBOX_SCHEMA, "as_of")

        # Refreshed incrementally by month, so that publishing does not scan the full workload history.
        self.workload_summaries = SummaryTable(
            f"{self.root}/workload_summaries",
            _WORKLOAD_SUMMARIES_SCHEMA,
            self.workloads,
            monthly_summaries,
        )

        # Maintained by the streaming jobs.
        self.figures = self._table("figures", _METRICS_SCHEMA, "as_of")
        self.gcp_daily_spend = self._table(
            "gcp_daily_spend", schemas.SPEND, day="spend_date"
        )
        self.job_items = self._table(
            "job_items", schemas.WORKLOAD_ROWS, day="usage_date"
        )
        self.aws_consumption = self._table(
            "aws_consumption", _AWS_CONSUMPTION_SCHEMA, day="usage_date"
        )
        self.aws_budget_status = self._table(
            "aws_budget_status", _BUDGET_STATUS_SCHEMA, "budget_year"
        )

        # The values each ingested file reported per spend key, and the revision history derived from them.
        self.statements = self._table(
            "statements", _STATEMENTS_SCHEMA, day="spend_date"
        )
        self.revisions = self._table("revisions", _REVISIONS_SCHEMA, day="spend_date")

        # The latest file, run or request per spend key, day or budget, so late input cannot overwrite newer data.
        self.last_files = self._table(
            "last_files", _LATEST_FILES_SCHEMA, day="spend_date"
        )
        self.last_runs = self._table("last_runs", _LATEST_RUNS_SCHEMA, day="spend_date")
        self.last_requests = self._table(
            "last_requests", _LATEST_REQUESTS_SCHEMA, "provider"
        )

        self.daily_log = self._log("daily_updates", _DAILY_LOG_SCHEMA)
        self.usage_log = self._log("usage_reports", _USAGE_LOG_SCHEMA)
        self.import_log = self._log("imports", _FILE_LOG_SCHEMA)
        self.drop_log = self._input_log("dropped_files", _FILE_LOG_SCHEMA, "dropped_at")
        self.run_log = self._input_log("collector_runs", _RUN_LOG_SCHEMA, "started_at")
        self.collection_log = self._log("collections", _COLLECTION_LOG_SCHEMA)
        self.restatement_log = self._log("restatements", _RESTATEMENT_LOG_SCHEMA)
        self.workload_log = self._log("workload_refreshes", _WORKLOAD_LOG_SCHEMA)
        self.refused_budgets = self._log("refused_budgets", _REJECTED_BUDGETS_SCHEMA)
        self.rejected_store_files = self._log(
            "rejected_store_files", _REJECTED_STORE_FILES_SCHEMA
        )
        self.store_import_log = self._log("store_imports", _STORE_IMPORTS_SCHEMA)

    @property
    def providers(self) -> DataFrame:
        """The provider dimension."""
        return (
            standard_providers(self.spark)
            if self._providers is None
            else self._providers
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept together with the tables the stream writes."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _table(
        self,
        name: str,
        schema: str,
        partition_col: str | None = None,
        day: str | None = None,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            partition_col,
            day,
            self._org_buckets if day else 1,
        )

    def _log(self, name: str, schema: str) -> LogTable:
        return LogTable(self.spark, f"{self.root}/logs/{name}", schema)

    def _input_log(self, name: str, schema: str, timestamp_col: str) -> InputLog:
        return InputLog(self.spark, f"{self.root}/logs/{name}", schema, timestamp_col)
