"""DuckDB reference SQL for the expected contents of the published reports as of 2026-08-17."""

from spendspark.queries.budgets_sql import (
    BUDGET_RUNWAY,
    CURRENT_METRICS,
    PORTFOLIO_TOTALS,
    SNAPSHOT_METRICS,
)
from spendspark.queries.spend_sql import (
    AMORTIZED_DAYS,
    SERVICE_BREAKDOWN,
    YEAR_TO_DATE_SPEND,
)
from spendspark.queries.workloads_sql import WORKLOAD_DOCUMENT

DASHBOARD_DOCUMENT = f"""
WITH figures AS ({SNAPSHOT_METRICS}), dates AS (SELECT DISTINCT as_of FROM figures), weeks AS (
    SELECT org_id, provider, as_of, count(DISTINCT spend_date + ((12 - isodow(spend_date)) % 7)::INT) AS week_count
    FROM (
        SELECT org_id, provider, spend_date FROM ({YEAR_TO_DATE_SPEND}) WHERE NOT monthly_billed
        UNION SELECT org_id, provider, spend_date FROM ({AMORTIZED_DAYS})
    )
    JOIN dates ON spend_date <= as_of GROUP BY ALL
), services AS (
    SELECT org_id, provider, as_of, count(*) AS service_count, first(service ORDER BY ytd DESC, service) AS top_service
    FROM (
        SELECT org_id, provider, as_of, coalesce(nullif(service, ''), '(unspecified)') AS service, sum(amount) AS ytd
        FROM ({YEAR_TO_DATE_SPEND}) JOIN dates ON spend_date <= as_of GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT org_id, strftime(as_of, '%Y-%m') AS label, provider,
    (row_number() OVER (PARTITION BY org_id, as_of ORDER BY sort_order))::INT AS list_position,
    figures.ytd::DOUBLE AS ytd, figures.burn_rate_31_dec AS december_cumulative, budget_alert,
    coalesce(week_count, 0)::INT AS week_count, coalesce(service_count, 0)::INT AS service_count, top_service,
    totals.ytd::DOUBLE AS total_ytd, alert_count
FROM figures
JOIN ({PORTFOLIO_TOTALS}) totals USING (org_id, as_of)
LEFT JOIN weeks USING (org_id, provider, as_of)
LEFT JOIN services USING (org_id, provider, as_of)"""

REPORT_LINES = f"""
SELECT org_id, provider, line_no, display_name, label, number_value,
    CASE WHEN line_no = 11 THEN if(budget_alert, 'YES', 'no') END AS text_value,
    CASE WHEN line_no <= 9 THEN 'money' WHEN line_no = 10 THEN 'percent' ELSE 'plain' END AS cell_format
FROM ({CURRENT_METRICS}) LEFT JOIN ({BUDGET_RUNWAY}) USING (org_id, provider), LATERAL (VALUES
    (1, 'Last month''s average daily spend', last_month_avg_daily),
    (2, 'Monthly spend (month-to-date)', monthly_spend),
    (3, 'This month projected (full month)', monthly_projected),
    (4, 'Yearly spend based on this month', monthly_projected * 12),
    (5, 'YTD', ytd),
    (6, '(burn rate) Total spend on 31 Dec', burn_rate_31_dec),
    (7, 'This month''s daily average over one year', monthly_spend::DOUBLE / 31 * 12 / 365),
    (8, 'Annual budget', annual_budget),
    (9, 'Projected year total', burn_rate_31_dec),
    (10, 'Budget utilization', budget_utilization),
    (11, 'Budget alert', NULL),
    (12, 'Months until budget exhausted', months_until_budget_exhausted)
) lines(line_no, label, number_value)
WHERE line_no <= 7 OR annual_budget > 0"""

PUBLISH_SITE = f"""
SELECT org_id, 'dashboard.json' AS file_name, TIMESTAMPTZ '2026-08-17 06:00:00+00' AS generated_at,
    DATE '2026-08-17' AS through_date, count(service) AS entry_count, coalesce(sum(ytd), 0)::DOUBLE AS total
FROM (SELECT DISTINCT org_id FROM ({CURRENT_METRICS})) LEFT JOIN ({SERVICE_BREAKDOWN}) USING (org_id) GROUP BY org_id
UNION ALL
SELECT org_id, 'report.csv', NULL, NULL, count(*), sum(number_value) FILTER (label = 'YTD')
FROM ({REPORT_LINES}) GROUP BY org_id
UNION ALL
SELECT org_id, 'scale.json', TIMESTAMPTZ '2026-08-17 06:00:00+00', max(end_date), count(*), sum(cost)::DOUBLE
FROM ({WORKLOAD_DOCUMENT}) GROUP BY org_id"""

WORKLOAD_VIEW_WITHDRAWAL = """
WITH groups AS (
    SELECT org_id, view_name, coalesce(nullif(group_name, ''), '(unlabelled)') AS shown_name,
        max(usage_date) AS last_date, round(sum(cost), 4) AS cost
    FROM workload_rows WHERE view_name IN ('gcp', 'gcp-projects', 'aws') GROUP BY ALL
)
SELECT org_id, 'scale.json' AS file_name, TIMESTAMPTZ '2026-08-17 06:00:00+00' AS generated_at,
    max(last_date) FILTER (view_name = 'aws') AS through_date, count(*) FILTER (view_name = 'aws') AS entry_count,
    coalesce(sum(cost) FILTER (view_name = 'aws'), 0)::DOUBLE AS total
FROM groups GROUP BY org_id"""
