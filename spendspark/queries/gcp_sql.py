"""DuckDB reference SQL for the expected results of the ``gcp`` queries."""


def first_label_sql(key: str, labels_column: str = "labels") -> str:
    """Return a SQL expression for the value of the first label with the given key."""
    return f"list_filter({labels_column}, lambda entry: entry.key = '{key}')[1].value"


EXPORT_ROWS = f"""
SELECT * EXCLUDE (service, sku), service.description AS service, sku.description AS sku, project.id AS project_id,
    timezone('America/Los_Angeles', usage_start_time)::DATE AS usage_date,
    date_trunc('month', usage_date)::DATE AS month_start,
    {first_label_sql("ci_job")} AS job,
    coalesce(cost, 0)::DECIMAL(18, 6) AS gross,
    coalesce(list_sum([credit.amount::DECIMAL(18, 6) FOR credit IN credits IF credit.type IN
        ('FEE_UTILIZATION_OFFSET', 'COMMITTED_USAGE_DISCOUNT_DOLLAR_BASE', 'COMMITTED_USAGE_DISCOUNT')]), 0)
        AS committed_credits,
    coalesce(list_sum([credit.amount::DECIMAL(18, 6) FOR credit IN credits IF credit.type IN
        ('SUSTAINED_USAGE_DISCOUNT', 'DISCOUNT', 'SUBSCRIPTION_BENEFIT')]), 0) AS other_savings,
    gross + committed_credits + other_savings AS net
FROM gcp_billing_export"""

CHARGES = f"SELECT * FROM ({EXPORT_ROWS}) WHERE cost_type NOT IN ('tax', 'adjustment')"

DATED_CHARGES = f"{CHARGES} AND usage_date IS NOT NULL"

LABEL_ENTRIES = f"""
WITH export AS ({EXPORT_ROWS})
SELECT org_id, gross, label_source, coalesce(entry.key, '') AS label_key, entry.value AS value
FROM (
    SELECT org_id, gross, 'labels' AS label_source, unnest(labels) AS entry FROM export
    UNION ALL SELECT org_id, gross, 'system_labels', unnest(system_labels) FROM export
    UNION ALL SELECT org_id, gross, 'project_labels', unnest(project.labels) FROM export
)"""

GCP_NET_COST = f"""
SELECT org_id, usage_start_time, usage_date, project_id, service, sku, gross, committed_credits, other_savings, net
FROM ({CHARGES})"""

GCP_DAILY_SPEND = f"""
SELECT org_id, 'gcp' AS provider, usage_date AS spend_date, coalesce(service, '') AS service, sum(net) AS amount,
    'USD' AS currency
FROM ({DATED_CHARGES}) GROUP BY ALL"""

GCP_COST_BREAKDOWN = f"""
SELECT org_id, usage_date, coalesce(project_id, '') AS project_id, coalesce(sku, '') AS sku,
    coalesce(location.region, '') AS region, sum(net) AS amount, sum(gross) AS gross, 'USD' AS unit
FROM ({CHARGES})
WHERE usage_start_time >= TIMESTAMPTZ '2026-01-01 00:00:00Z' AND usage_start_time < TIMESTAMPTZ '2026-08-18 00:00:00Z'
GROUP BY ALL"""

GCP_LABEL_FILTER = f"""
WITH charges AS ({CHARGES}), picked AS (
    SELECT 'any_job' AS filter_name, * FROM charges WHERE len([1 FOR e IN labels IF e.key = 'ci_job']) > 0
    UNION ALL SELECT 'preemptible', * FROM charges
    WHERE len([1 FOR e IN system_labels IF e.key = 'host/preemptible' AND e.value = 'true']) > 0
    UNION ALL SELECT 'prod_projects', * FROM charges
    WHERE len([1 FOR e IN project.labels IF e.key = 'env' AND e.value = 'prod']) > 0
    UNION ALL SELECT 'scale_control', * FROM charges
    WHERE contains(project_id, 'scale') AND len([1 FOR e IN labels IF e.key = 'node_role' AND e.value = 'control']) > 0
)
SELECT org_id, filter_name, coalesce(service, '') AS service, sum(net) AS net, sum(gross) AS gross,
    count(*) AS row_count
FROM picked GROUP BY ALL"""

GCP_MONTHLY_SERVICE_REPORT = f"""
SELECT org_id, month_start, coalesce(service, '') AS service, sum(gross) AS cost,
    sum(committed_credits) AS committed_credits, sum(other_savings) AS other_savings, sum(net) AS subtotal,
    CASE WHEN sum(gross) > 0 THEN sum(gross - net)::DOUBLE / sum(gross)::DOUBLE ELSE 0 END AS discount_rate
FROM ({DATED_CHARGES}) GROUP BY ALL"""

GCP_COST_MOVERS = f"""
WITH monthly AS (
    SELECT org_id, month_start, coalesce(project_id, '') AS project_id, coalesce(service, '') AS service,
        sum(net) AS net
    FROM ({DATED_CHARGES}) GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly
), compared AS (
    SELECT org_id, month_start, project_id, service, coalesce(earlier.net, 0) AS previous_net,
        coalesce(monthly.net, 0) AS net, coalesce(monthly.net, 0) - coalesce(earlier.net, 0) AS net_change
    FROM monthly FULL JOIN earlier USING (org_id, month_start, project_id, service)
)
SELECT org_id, month_start,
    (row_number() OVER (of_month ORDER BY abs(net_change) DESC, project_id, service))::INT AS change_rank,
    project_id, service, previous_net, net, net_change, sum(net_change) OVER of_month AS month_change
FROM compared SEMI JOIN monthly USING (org_id, month_start) SEMI JOIN earlier USING (org_id, month_start)
WHERE net_change <> 0
WINDOW of_month AS (PARTITION BY org_id, month_start)
QUALIFY change_rank <= 10"""

GCP_LABEL_COLUMNS = f"""
SELECT org_id, usage_start_time, project.id AS project_id, cost::DECIMAL(18, 6) AS cost,
    {first_label_sql("ci_job")} AS job, {first_label_sql("cluster")} AS cluster_name,
    {first_label_sql("node_role")} AS node_role, {first_label_sql("team")} AS team
FROM gcp_billing_export"""

GCP_LABEL_RANKING = f"""
SELECT org_id, label_source, label_key, sum(gross) AS cost, count(*) AS row_count,
    (row_number() OVER (PARTITION BY org_id, label_source ORDER BY sum(gross) DESC, label_key))::INT AS cost_rank
FROM ({LABEL_ENTRIES}) GROUP BY org_id, label_source, label_key
QUALIFY cost_rank <= 500"""

GCP_LABEL_VALUE_RANKING = f"""
SELECT *, (row_number() OVER (PARTITION BY org_id, label_key ORDER BY cost DESC, label_value))::INT AS cost_rank
FROM (
    SELECT org_id, label_key, coalesce(value, '') AS label_value, sum(gross) AS cost, count(*) AS row_count
    FROM ({LABEL_ENTRIES}) WHERE label_source = 'labels' AND label_key IN ('ci_job', 'instance') GROUP BY ALL
)
QUALIFY cost_rank <= 500"""

EXACT_LABEL_CARDINALITY = f"""
SELECT org_id, label_source, label_key, count(*) AS entry_count, count(DISTINCT value) AS value_count
FROM ({LABEL_ENTRIES}) GROUP BY ALL"""

APPROX_COSTLY_INSTANCES = f"""
SELECT org_id, month_start, instance, sum(sum(gross)) OVER (PARTITION BY org_id, month_start) AS month_total,
    sum(gross) AS cost_estimate
FROM (SELECT *, {first_label_sql("instance")} AS instance FROM ({EXPORT_ROWS}))
WHERE cost > 0 AND instance <> '' AND month_start IS NOT NULL
GROUP BY org_id, month_start, instance
QUALIFY cost_estimate * 50 >= month_total"""

JOB_ROLE_SPLIT = f"""
SELECT *, sum(net) OVER (PARTITION BY org_id, job) AS job_net,
    CASE WHEN job_net > 0 THEN net::DOUBLE / job_net::DOUBLE END AS job_share
FROM (
    SELECT org_id, job, coalesce({first_label_sql("node_role")}, '') AS node_role, coalesce(sku, '') AS sku,
        sum(net) AS net, sum(gross) AS gross
    FROM ({CHARGES}) WHERE job <> '' GROUP BY 1, 2, 3, 4
)"""

JOB_RUN_COSTS = f"""
WITH instants AS (
    SELECT org_id, job, coalesce(project_id, '') AS project_id, usage_start_time AS used_at, sum(net) AS net,
        count(*) AS row_count
    FROM ({DATED_CHARGES}) WHERE job <> '' GROUP BY ALL
), steps AS (
    SELECT *, epoch_us(used_at) - lag(epoch_us(used_at)) OVER (PARTITION BY org_id, job, project_id ORDER BY used_at)
        AS step
    FROM instants
), runs AS (
    SELECT org_id, job, project_id, min(used_at) AS first_usage, max(used_at) AS last_usage, sum(net) AS net,
        sum(row_count)::BIGINT AS row_count
    FROM (
        SELECT *, count(*) FILTER (step > 3600e6) OVER (PARTITION BY org_id, job, project_id ORDER BY used_at) AS run
        FROM steps
    )
    GROUP BY org_id, job, project_id, run
)
SELECT *, net * 20 <= greatest(max(net) OVER (PARTITION BY org_id, job), 0) AS is_leftover FROM runs"""

UNLABELLED_COST_ALLOCATION = f"""
WITH sums AS (
    SELECT org_id, month_start, coalesce(project_id, '') AS project_id, coalesce(job, '') AS job, sum(net) AS net
    FROM ({DATED_CHARGES}) GROUP BY ALL
), weighed AS (
    SELECT *, coalesce(sum(net) FILTER (job = '') OVER of_project, 0) AS unlabelled,
        sum(net) FILTER (job <> '' AND net > 0) OVER of_project AS positive
    FROM sums WINDOW of_project AS (PARTITION BY org_id, month_start, project_id)
)
SELECT org_id, month_start, job, sum(CASE WHEN job = '' THEN 0 ELSE net END) AS direct_cost,
    sum(CASE WHEN job = '' THEN net::DOUBLE WHEN net > 0 THEN unlabelled::DOUBLE * net / positive ELSE 0 END)
        AS allocated_cost
FROM weighed WHERE job <> '' OR positive IS NULL GROUP BY ALL"""

JOB_PROJECT_POOLS = f"""
WITH RECURSIVE charges AS ({CHARGES}), links AS (
    SELECT DISTINCT org_id, job, project_id FROM charges WHERE job <> '' AND project_id <> ''
), reached(org_id, project_id, other) AS (
    SELECT org_id, project_id, project_id FROM links
    UNION
    SELECT reached.org_id, reached.project_id, onward.project_id
    FROM reached
    JOIN links ON links.org_id = reached.org_id AND links.project_id = reached.other
    JOIN links onward ON onward.org_id = links.org_id AND onward.job = links.job
), pools AS (
    SELECT org_id, project_id, min(other) AS pool_id FROM reached GROUP BY ALL
), members AS (
    SELECT org_id, 'project' AS member_kind, project_id AS member_name, pool_id, sum(net) AS net
    FROM pools JOIN charges USING (org_id, project_id) GROUP BY ALL
    UNION
    SELECT org_id, 'job', job, pool_id, 0 FROM pools JOIN links USING (org_id, project_id)
)
SELECT * EXCLUDE (net), count(*) FILTER (member_kind = 'job') OVER pool AS job_count,
    count(*) FILTER (member_kind = 'project') OVER pool AS project_count, sum(net) OVER pool AS pool_net
FROM members WINDOW pool AS (PARTITION BY org_id, pool_id)"""
