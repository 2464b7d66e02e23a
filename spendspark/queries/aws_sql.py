"""DuckDB reference SQL for the queries in ``aws``."""

LINE_ITEMS_SQL = """
SELECT * REPLACE (coalesce(service, '') AS service, coalesce(usage_type, '') AS usage_type),
    timezone('UTC', usage_start_time)::DATE AS usage_date, date_trunc('month', usage_date)::DATE AS month_start,
    coalesce(nullif(currency, ''), 'USD') AS unit
FROM aws_line_items"""

CONSUMPTION_SQL = (
    f"SELECT * FROM ({LINE_ITEMS_SQL}) WHERE record_type NOT IN ('Refund', 'Credit')"
)

AWS_DAILY_SPEND = f"""
SELECT org_id, 'aws' AS provider, usage_date AS spend_date, service, sum(unblended_cost) AS amount, unit AS currency
FROM ({CONSUMPTION_SQL}) GROUP BY ALL"""

AWS_COST_BREAKDOWN = f"""
SELECT org_id, usage_date, service, usage_type, unit, round(sum(unblended_cost), 6) AS amount
FROM ({CONSUMPTION_SQL}) WHERE usage_date BETWEEN DATE '2026-01-01' AND DATE '2026-08-17' GROUP BY ALL"""

AWS_COST_FILTER = f"""
SELECT org_id, month_start, service, unit, sum(unblended_cost) AS amount, count(*) AS row_count
FROM ({CONSUMPTION_SQL})
WHERE tags['team'] IN ('platform', 'release', 'storage', 'network') AND tags['environment'] IN ('prod', 'test')
    AND region IN ('north-1', 'north-2', 'coast-1', 'plains-3')
GROUP BY ALL"""

AWS_HOURLY_USAGE = f"""
SELECT org_id, to_timestamp(floor(epoch(usage_start_time) / 3600) * 3600) AS hour_start,
    coalesce(instance_type, '') AS instance_type, coalesce(region, '') AS region,
    coalesce(usage_unit, '') AS usage_unit, sum(usage_quantity) AS quantity
FROM ({CONSUMPTION_SQL}) WHERE usage_quantity IS NOT NULL GROUP BY ALL"""

BREAKDOWN_SHARES = f"""
WITH periods AS (
    SELECT org_id, unit, month_start, record_type, service, sum(unblended_cost) AS amount
    FROM ({LINE_ITEMS_SQL}) GROUP BY ALL
), wholes AS (
    SELECT org_id, unit, sum(amount) AS grand_total, sum(abs(amount)) AS volume FROM periods GROUP BY ALL
)
SELECT org_id, unit, record_type, service, total, grand_total,
    CASE WHEN abs(grand_total) * 100 < volume THEN volume ELSE abs(grand_total) END AS denominator,
    CASE WHEN denominator = 0 THEN 0 ELSE 100 * total::DOUBLE / denominator::DOUBLE END AS share_pct,
    (row_number() OVER (PARTITION BY org_id, unit ORDER BY total DESC, record_type, service))::INT AS total_rank
FROM (SELECT org_id, unit, record_type, service, sum(amount) AS total FROM periods GROUP BY ALL)
JOIN wholes USING (org_id, unit)"""

AWS_TAG_VALUES = """
WITH used AS (
    SELECT DISTINCT org_id, entry.key AS tag_key, coalesce(entry.value, '') AS tag_value
    FROM (SELECT org_id, unnest(map_entries(tags)) AS entry FROM aws_line_items)
), key_sets AS (
    SELECT DISTINCT org_id, coalesce(map_keys(tags), []) AS tag_keys FROM aws_line_items
)
SELECT *, (row_number() OVER (PARTITION BY org_id, tag_key ORDER BY tag_value))::INT AS list_position
FROM (
    FROM used
    UNION SELECT org_id, tag_key, '' FROM used JOIN key_sets USING (org_id) WHERE NOT list_contains(tag_keys, tag_key)
)"""

AWS_TAG_CHARGEBACK = f"""
SELECT *, CASE WHEN sum(amount) OVER of_month > 0 THEN amount::DOUBLE / sum(amount) OVER of_month END AS month_share
FROM (
    SELECT org_id, month_start, unit, coalesce(tags['team'], '') AS team,
        coalesce(cost_categories['Division'], '') AS division, sum(amortized_cost) AS amount
    FROM ({CONSUMPTION_SQL}) WHERE amortized_cost IS NOT NULL GROUP BY ALL
)
WINDOW of_month AS (PARTITION BY org_id, month_start, unit)"""

AWS_METRIC_COMPARISON = f"""
SELECT *, greatest(unblended_cost, blended_cost, amortized_cost, net_unblended_cost, net_amortized_cost)
    - least(unblended_cost, blended_cost, amortized_cost, net_unblended_cost, net_amortized_cost) AS spread,
    spread < 0.01 AS metrics_agree
FROM (
    SELECT org_id, linked_account, month_start, unit, sum(unblended_cost) AS unblended_cost,
        sum(blended_cost) AS blended_cost, sum(amortized_cost) AS amortized_cost,
        sum(net_unblended_cost) AS net_unblended_cost, sum(net_amortized_cost) AS net_amortized_cost,
        count(*) FILTER (blended_cost + amortized_cost + net_unblended_cost + net_amortized_cost IS NULL)
            AS incomplete_rows
    FROM ({CONSUMPTION_SQL}) GROUP BY ALL
)"""

AWS_CREDIT_COVERAGE = f"""
SELECT *, consumption + credits + refunds AS out_of_pocket,
    CASE WHEN consumption > 0 THEN (-credits)::DOUBLE / consumption::DOUBLE END AS covered_share,
    sum(credits) OVER (PARTITION BY org_id, linked_account, unit, year(month_start) ORDER BY month_start) AS credits_ytd
FROM (
    SELECT org_id, linked_account, unit, month_start,
        coalesce(sum(unblended_cost) FILTER (record_type NOT IN ('Credit', 'Refund')), 0) AS consumption,
        coalesce(sum(unblended_cost) FILTER (record_type = 'Credit'), 0) AS credits,
        coalesce(sum(unblended_cost) FILTER (record_type = 'Refund'), 0) AS refunds
    FROM ({LINE_ITEMS_SQL}) GROUP BY ALL
)"""
