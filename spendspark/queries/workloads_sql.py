"""DuckDB reference SQL for the queries in ``workloads``."""

from spendspark.queries.aws_sql import CONSUMPTION_SQL
from spendspark.queries.gcp_sql import DATED_CHARGES


def build_compaction_sql(source_sql: str) -> str:
    """Build SQL that compacts ``source_sql`` to the top eight items per day and group, plus a remainder row."""
    return f"""
    SELECT org_id, view_name, usage_date, group_name, if(place > 8, 'Other', item) AS item, place > 8 AS is_tail,
        round(sum(net), 4) AS cost, round(sum(listed), 4) AS gross
    FROM (
        SELECT org_id, view_name, usage_date, group_name, item, sum(cost) AS net, sum(coalesce(gross, cost)) AS listed,
            row_number() OVER (PARTITION BY org_id, view_name, usage_date, group_name ORDER BY net DESC, item) AS place
        FROM ({source_sql}) GROUP BY 1, 2, 3, 4, 5 HAVING round(net, 4) <> 0 OR round(listed, 4) <> 0
    )
    GROUP BY ALL HAVING cost <> 0 OR gross <> 0"""


NORMALIZED_WORKLOAD_ROWS = """
SELECT org_id, view_name, usage_date, coalesce(nullif(group_name, ''), '(unlabelled)') AS group_name,
    coalesce(nullif(item, ''), '(none)') AS item, cost, coalesce(gross, cost) AS gross
FROM workload_rows"""

WORKLOAD_BY_JOB = f"""
SELECT org_id, 'gcp' AS view_name, usage_date, job AS group_name, coalesce(sku, '') AS item,
    sum(net)::DECIMAL(28, 10) AS cost, sum(gross)::DECIMAL(28, 10) AS gross
FROM ({DATED_CHARGES}) WHERE regexp_matches(lower(job), 'scale|performance') GROUP BY ALL"""

WORKLOAD_BY_PROJECT = f"""
SELECT org_id, 'gcp-projects' AS view_name, usage_date, project_id AS group_name, coalesce(service, '') AS item,
    sum(net)::DECIMAL(28, 10) AS cost, sum(gross)::DECIMAL(28, 10) AS gross
FROM ({DATED_CHARGES}) WHERE contains(project_id, 'scale') GROUP BY ALL"""

WORKLOAD_BY_ACCOUNT = f"""
SELECT org_id, 'aws' AS view_name, usage_date, coalesce(nullif(account_name, ''), linked_account) AS group_name,
    usage_type AS item, sum(unblended_cost) AS cost, sum(unblended_cost) AS gross
FROM ({CONSUMPTION_SQL}) JOIN workload_accounts USING (org_id, linked_account) GROUP BY ALL"""

RECOMPUTED_WORKLOAD_ROWS = build_compaction_sql(
    f"{WORKLOAD_BY_JOB} UNION ALL {WORKLOAD_BY_PROJECT} UNION ALL {WORKLOAD_BY_ACCOUNT}"
)

WORKLOAD_VIEW_OVERLAP = f"""
SELECT org_id, month_start,
    sum(if(by_job AND by_project, net, 0)) AS in_both, sum(if(by_job AND NOT by_project, net, 0)) AS job_only,
    sum(if(by_project AND NOT by_job, net, 0)) AS project_only, sum(if(by_job OR by_project, 0, net)) AS in_neither,
    CASE WHEN in_both + project_only > 0 THEN in_both::DOUBLE / (in_both + project_only) END AS label_coverage
FROM (
    SELECT *, regexp_matches(lower(coalesce(job, '')), 'scale|performance') AS by_job,
        contains(coalesce(project_id, ''), 'scale') AS by_project
    FROM ({DATED_CHARGES})
)
GROUP BY org_id, month_start"""

WORKLOAD_COMPACT = build_compaction_sql("FROM workload_rows")

WORKLOAD_ROLLUP = f"""
WITH named AS ({NORMALIZED_WORKLOAD_ROWS}), sums AS (
    SELECT org_id, view_name, grain, if(grain LIKE 'group%', group_name, '') AS group_name,
        CASE WHEN grain LIKE '%day' THEN usage_date::VARCHAR WHEN grain = 'month' THEN strftime(usage_date, '%Y-%m')
            ELSE '' END AS period_label,
        round(sum(cost), 4) AS cost, round(sum(gross) FILTER (grain NOT LIKE '%day'), 4) AS gross
    FROM named, unnest(['total', 'group', 'month', 'day', 'group_day']) t(grain)
    GROUP BY ALL
)
SELECT *, CASE WHEN grain = 'group' THEN
    row_number() OVER (PARTITION BY org_id, view_name, grain ORDER BY cost DESC, group_name) END::INT AS group_rank
FROM sums WHERE cost <> 0 OR grain NOT LIKE '%day'"""

WORKLOAD_HEADLINE = """
SELECT org_id, min(first_date) AS first_date, max(last_date) AS last_date, count(*)::INT AS view_count,
    sum(if(view_name = 'gcp-projects', 0, cost)) AS headline_cost
FROM (
    SELECT org_id, view_name, min(usage_date) AS first_date, max(usage_date) AS last_date, round(sum(cost), 4) AS cost
    FROM workload_rows GROUP BY ALL
)
GROUP BY org_id"""

WORKLOAD_COST_PER_RUN = f"""
WITH days AS (
    SELECT org_id, view_name, group_name, sum(cost) AS day_cost,
        greatest(max(round(sum(cost), 4)) OVER (PARTITION BY org_id, view_name, group_name), 0) AS peak_day_cost
    FROM ({NORMALIZED_WORKLOAD_ROWS}) GROUP BY org_id, view_name, group_name, usage_date
)
SELECT org_id, view_name, group_name, round(sum(day_cost), 4) AS cost, peak_day_cost,
    (count(*) FILTER (round(day_cost, 4) * 20 > peak_day_cost))::INT AS active_days,
    CASE WHEN active_days = 0 THEN 0
        ELSE (sign(cost) * (((abs(cost) * 20000)::BIGINT + active_days) // (2 * active_days)))::BIGINT * 0.0001
    END AS cost_per_active_day
FROM days GROUP BY org_id, view_name, group_name, peak_day_cost"""

WORKLOAD_TOP_ITEMS = f"""
WITH items AS (
    SELECT org_id, view_name, grain, if(grain = 'group', group_name, '') AS group_name, item, sum(cost) AS cost
    FROM ({NORMALIZED_WORKLOAD_ROWS}), unnest(['group', 'view']) t(grain) GROUP BY ALL
), listed AS (
    SELECT org_id, view_name, grain, group_name, least(place, 13)::INT AS item_rank,
        if(place > 12, 'Other', item) AS item, place > 12 AS is_tail, round(sum(cost), 4) AS cost
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY org_id, view_name, grain, group_name ORDER BY cost DESC, item) AS place
        FROM items
    )
    GROUP BY ALL
)
SELECT *, CASE WHEN cost > 0 THEN
    100 * cost::DOUBLE / sum(cost) FILTER (cost > 0) OVER (PARTITION BY org_id, view_name, grain, group_name)
    END AS share_pct
FROM listed"""

DISCOUNT_SAVINGS = f"""
WITH cells AS (
    SELECT *, CASE WHEN gross > 0 AND (gross - cost) * 200 > gross THEN 1 - cost::DOUBLE / gross END AS saving
    FROM (
        SELECT org_id, view_name, month_label, round(sum(cost), 4) AS cost, round(sum(gross), 4) AS gross
        FROM ({NORMALIZED_WORKLOAD_ROWS}), unnest([strftime(usage_date, '%Y-%m'), 'Total']) t(month_label)
        WHERE view_name IN ('gcp', 'gcp-projects', 'aws') GROUP BY ALL
    )
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY org_id ORDER BY month_label = 'Total', month_label DESC) AS place
    FROM (SELECT DISTINCT org_id, month_label FROM cells)
)
SELECT org_id, month_label, least(place, 13)::INT AS list_position,
    g.cost AS gcp_cost, g.gross AS gcp_gross, g.saving AS gcp_saving,
    p.cost AS projects_cost, p.gross AS projects_gross, p.saving AS projects_saving,
    a.cost AS aws_cost, a.gross AS aws_gross, a.saving AS aws_saving
FROM lines
LEFT JOIN (FROM cells WHERE view_name = 'gcp') g USING (org_id, month_label)
LEFT JOIN (FROM cells WHERE view_name = 'gcp-projects') p USING (org_id, month_label)
LEFT JOIN (FROM cells WHERE view_name = 'aws') a USING (org_id, month_label)
WHERE place <= 12 OR month_label = 'Total'"""

WORKLOAD_DOCUMENT = f"""
WITH kinds(view_name, group_kind) AS (
    VALUES ('gcp', 'job'), ('gcp-projects', 'project'), ('aws', 'account')
), summary AS ({WORKLOAD_ROLLUP}), dates AS (
    SELECT org_id, min(usage_date) AS start_date, max(usage_date) AS end_date
    FROM workload_rows JOIN kinds USING (view_name) GROUP BY ALL
), of_view AS (
    SELECT org_id, view_name, max(cost) FILTER (grain = 'total') AS view_total,
        (count(*) FILTER (grain = 'month'))::INT AS month_count
    FROM summary GROUP BY ALL
), of_group AS (
    SELECT org_id, view_name, group_name, max(group_rank) AS list_position, max(gross) AS gross,
        (count(*) FILTER (grain = 'group_day'))::INT AS day_count
    FROM summary GROUP BY ALL
), items AS (
    SELECT org_id, view_name, group_name, arg_min(item, item_rank) AS top_item, count(*)::INT AS item_count
    FROM ({WORKLOAD_TOP_ITEMS}) GROUP BY ALL
)
SELECT org_id, view_name, group_name, start_date, end_date, group_kind, view_total, month_count, list_position,
    cost, gross, active_days, top_item, item_count, day_count
FROM ({WORKLOAD_COST_PER_RUN})
JOIN kinds USING (view_name) JOIN dates USING (org_id) JOIN of_view USING (org_id, view_name)
JOIN of_group USING (org_id, view_name, group_name) JOIN items USING (org_id, view_name, group_name)"""

REFRESHED_ROWS = f"""
SELECT * EXCLUDE (is_tail) REPLACE (cost::DECIMAL(28, 10) AS cost, gross::DECIMAL(28, 10) AS gross)
FROM ({RECOMPUTED_WORKLOAD_ROWS}) WHERE usage_date BETWEEN DATE '2026-07-01' AND DATE '2026-08-17'
UNION ALL
SELECT org_id, view_name, usage_date, group_name, item, cost, coalesce(gross, cost)
FROM workload_rows
WHERE NOT (
    usage_date BETWEEN DATE '2026-07-01' AND DATE '2026-08-17'
    AND (view_name IN ('gcp', 'gcp-projects') AND org_id IN (SELECT org_id FROM gcp_billing_export)
        OR view_name = 'aws' AND org_id IN (SELECT org_id FROM aws_line_items))
)"""

WORKLOAD_REFRESH = f"SELECT * REPLACE (round(cost, 4) AS cost, round(gross, 4) AS gross) FROM ({REFRESHED_ROWS})"

WORKLOAD_MONTHLY_SUMMARY = f"""
SELECT org_id, view_name, group_name, date_trunc('month', usage_date)::DATE AS month_start, sum(cost) AS cost,
    sum(gross) AS gross, count(*) AS stored_rows, count(DISTINCT usage_date) AS day_count,
    count(DISTINCT item) AS item_count
FROM ({REFRESHED_ROWS}) GROUP BY ALL"""

WORKLOAD_BACKFILL = f"""
SELECT org_id, view_name, date_trunc('month', usage_date)::DATE AS month_start, count(*) AS stored_rows,
    count(DISTINCT group_name) AS group_count, sum(cost) AS cost, sum(gross) AS gross
FROM ({RECOMPUTED_WORKLOAD_ROWS}) GROUP BY ALL"""
