"""DuckDB reference SQL for the expected results of the ``restatement`` queries."""

from spendspark.queries.aws_sql import CONSUMPTION_SQL
from spendspark.queries.gcp_sql import DATED_CHARGES

RAW_SPEND = f"""
SELECT org_id, 'gcp' AS provider, usage_date AS spend_date, month_start, coalesce(service, '') AS service,
    net::DECIMAL(28, 10) AS amount, 'USD' AS currency, timezone('UTC', export_time) AS arrived_at
FROM ({DATED_CHARGES})
UNION ALL
SELECT org_id, 'aws', usage_date, month_start, service, unblended_cost, unit, timezone('UTC', posted_at)
FROM ({CONSUMPTION_SQL})"""

HAS_RAW_ROWS = """(
    provider = 'gcp' AND org_id IN (SELECT org_id FROM gcp_billing_export)
    OR provider = 'aws' AND org_id IN (SELECT org_id FROM aws_line_items))"""

COLLECT_GCP = f"""
FROM (
    FROM spend WHERE NOT ({HAS_RAW_ROWS} AND spend_date BETWEEN DATE '2026-07-01' AND DATE '2026-07-31')
    UNION ALL BY NAME
    SELECT org_id, provider, spend_date, service, sum(amount) AS amount, currency
    FROM ({RAW_SPEND}) WHERE month_start = DATE '2026-07-01' GROUP BY ALL
)
WHERE provider = 'gcp'"""

LATE_DATA_RESTATEMENT = f"""
FROM spend
WHERE provider IN ('gcp', 'aws') AND NOT ({HAS_RAW_ROWS} AND spend_date BETWEEN DATE '2026-06-01' AND DATE '2026-08-17')
UNION ALL BY NAME
SELECT org_id, provider, spend_date, service, sum(amount) AS amount, currency
FROM ({RAW_SPEND})
WHERE month_start = DATE '2026-06-01' AND arrived_at < TIMESTAMP '2026-07-03 06:00:00'
    OR spend_date BETWEEN DATE '2026-07-01' AND DATE '2026-08-17' AND arrived_at < TIMESTAMP '2026-08-17 06:00:00'
GROUP BY ALL"""

SERVICE_DETAIL_BACKFILL = f"""
WITH gone AS (
    SELECT org_id, provider, date_trunc('month', spend_date)::DATE AS month_start, count(*) AS row_count,
        count(*) FILTER (service = '') AS day_totals, sum(amount) AS amount
    FROM spend WHERE {HAS_RAW_ROWS} AND spend_date BETWEEN DATE '2025-07-01' AND DATE '2026-08-17' GROUP BY ALL
), come AS (
    SELECT org_id, provider, month_start, count(DISTINCT (spend_date, service, currency)) AS row_count,
        sum(amount) AS amount
    FROM ({RAW_SPEND}) WHERE spend_date BETWEEN DATE '2025-07-01' AND DATE '2026-08-17' GROUP BY ALL
)
SELECT org_id, provider, month_start, coalesce(gone.row_count, 0) AS removed,
    coalesce(day_totals, 0) AS day_totals_removed, coalesce(come.row_count, 0) AS added,
    coalesce(gone.amount, 0) AS amount_removed, coalesce(come.amount, 0) AS amount_added
FROM gone FULL JOIN come USING (org_id, provider, month_start)"""

LATE_COST_DRIFT = f"""
SELECT org_id, provider, month_start, sum(amount) AS final_amount,
    sum(if(arrived_at < closed_at, amount, 0)) AS at_close,
    sum(if(arrived_at < last_run_at, amount, 0)) AS at_last_restatement,
    final_amount - at_last_restatement AS missed_amount, count(*) FILTER (arrived_at >= last_run_at) AS missed_rows
FROM (
    SELECT *, month_start + INTERVAL '1 month 6 hours' AS closed_at,
        last_day(month_start + INTERVAL 1 MONTH) + INTERVAL 6 HOUR AS last_run_at
    FROM ({RAW_SPEND})
)
GROUP BY org_id, provider, month_start"""

SORTED_LATENESS = """
SELECT org_id, provider, list_sort(list(floor((epoch_us(arrived_at) - epoch_us(used_at)) / 1e6)::BIGINT)) AS seconds
FROM (
    SELECT org_id, 'gcp' AS provider, usage_start_time AS used_at, export_time AS arrived_at FROM gcp_billing_export
    UNION ALL SELECT org_id, 'aws', usage_start_time, posted_at FROM aws_line_items
)
WHERE used_at IS NOT NULL GROUP BY ALL"""
