"""DuckDB reference SQL for the final output of the streaming jobs."""

from spendspark.queries.aws_sql import CONSUMPTION_SQL
from spendspark.queries.budgets_sql import SNAPSHOT_METRICS
from spendspark.queries.gcp_sql import GCP_DAILY_SPEND
from spendspark.queries.workloads_sql import WORKLOAD_BY_JOB, build_compaction_sql

STREAM_IDLE_REFRESH = f"""
SELECT org_id, provider, as_of, monthly_spend, ytd, burn_rate_31_dec AS projected_year_total, budget_utilization,
    budget_alert
FROM ({SNAPSHOT_METRICS}) WHERE as_of >= DATE '2026-07-31'"""

STREAM_GCP_DAILY_SPEND = GCP_DAILY_SPEND

STREAM_WORKLOAD_ROWS = build_compaction_sql(WORKLOAD_BY_JOB)

STREAM_AWS_BUDGET_WATCH = f"""
WITH days AS (
    SELECT org_id, year(usage_date)::INT AS budget_year, usage_date, sum(unblended_cost) AS amount,
        sum(amount) OVER (PARTITION BY org_id, budget_year ORDER BY usage_date) AS so_far
    FROM ({CONSUMPTION_SQL}) GROUP BY org_id, usage_date
)
SELECT org_id, budget_year, annual_budget, sum(amount) AS consumed,
    min(usage_date) FILTER (alert_threshold > 0 AND so_far >= alert_threshold * annual_budget) AS threshold_day,
    min(usage_date) FILTER (so_far >= annual_budget) AS day_zero
FROM days JOIN budgets USING (org_id, budget_year)
WHERE provider = 'aws' AND annual_budget > 0 GROUP BY ALL"""
