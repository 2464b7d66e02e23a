"""DuckDB reference SQL for the expected results of the ``spend`` queries as of 2026-08-17."""

from spendspark.queries.aws_sql import AWS_DAILY_SPEND
from spendspark.queries.budgets_sql import CURRENT_METRICS, KNOWN_PROVIDER_SPEND
from spendspark.queries.gcp_sql import GCP_DAILY_SPEND

YEAR_TO_DATE_SPEND = f"{KNOWN_PROVIDER_SPEND} WHERE spend_date BETWEEN DATE '2026-01-01' AND DATE '2026-08-17'"

DAILY_TOTALS = f"""
SELECT org_id, provider, spend_date, sum(amount) AS amount FROM ({KNOWN_PROVIDER_SPEND}) WHERE NOT monthly_billed GROUP BY ALL"""

PROVIDER_ENRICH = """
SELECT spend.*, providers.provider IS NOT NULL AS known, coalesce(display_name, spend.provider) AS display_name,
    sort_order, coalesce(monthly_billed, false) AS monthly_billed, default_format
FROM spend LEFT JOIN providers ON spend.provider = providers.provider"""

SERVICE_BREAKDOWN = f"""
SELECT *, (row_number() OVER (PARTITION BY org_id, provider ORDER BY ytd DESC, service))::INT AS ytd_rank
FROM (
    SELECT org_id, provider, coalesce(nullif(service, ''), '(unspecified)') AS service, sum(amount) AS ytd,
        coalesce(sum(amount) FILTER (month(spend_date) = 8), 0) AS monthly_spend
    FROM ({YEAR_TO_DATE_SPEND}) GROUP BY ALL
)"""

TOP_SPENDERS = f"""
WITH services AS ({SERVICE_BREAKDOWN}), ranked AS (
    SELECT *, least(row_number() OVER (list ORDER BY amount DESC, service), 9)::INT AS spend_rank,
        sum(amount) OVER list AS whole, count(*) OVER list AS kept
    FROM (
        SELECT org_id, provider, 'ytd' AS metric, service, ytd AS amount FROM services
        UNION ALL SELECT org_id, provider, 'month', service, monthly_spend FROM services
    )
    WHERE amount > 0 WINDOW list AS (PARTITION BY org_id, provider, metric)
)
SELECT org_id, provider, metric, spend_rank,
    CASE WHEN spend_rank = 9 THEN 'Other (' || count(*) || ')' ELSE min(service) END AS service,
    sum(amount) AS amount, 100 * sum(amount)::DOUBLE / whole::DOUBLE AS share_pct,
    kept = 1 AND min(service) = '(unspecified)' AS only_unspecified
FROM ranked GROUP BY org_id, provider, metric, spend_rank, whole, kept"""

MONTHLY_FORECAST = f"""
WITH months AS (
    SELECT org_id, provider, month_no::INT AS month_no, ytd::DOUBLE / 229 AS rate,
        CASE WHEN month_no < 8 THEN 0 WHEN month_no = 8 THEN 14 ELSE day(last_day(make_date(2026, month_no, 1))) END
            AS days_ahead
    FROM ({CURRENT_METRICS}), range(1, 13) t(month_no)
), actuals AS (
    SELECT org_id, provider, month(spend_date) AS month_no, sum(amount) AS actual FROM ({YEAR_TO_DATE_SPEND}) GROUP BY ALL
)
SELECT org_id, provider, month_no, coalesce(actual, 0)::DOUBLE + rate * days_ahead AS amount,
    sum(amount) OVER (PARTITION BY org_id, provider ORDER BY month_no) AS cumulative, month_no >= 8 AS is_forecast
FROM months LEFT JOIN actuals USING (org_id, provider, month_no)"""

WEEKLY_SPEND = f"""
SELECT *, sum(amount) OVER (PARTITION BY org_id, provider ORDER BY week_end) AS cumulative
FROM (
    SELECT org_id, provider, spend_date + ((12 - isodow(spend_date)) % 7)::INT AS week_end, sum(amount) AS amount
    FROM ({YEAR_TO_DATE_SPEND}) WHERE NOT monthly_billed GROUP BY ALL
)"""

AMORTIZED_DAYS = f"""
SELECT org_id, provider, month_start + days_in::INT AS spend_date,
    invoiced::DOUBLE / day(last_day(month_start)) AS amount
FROM (
    SELECT org_id, provider, date_trunc('month', spend_date)::DATE AS month_start, sum(amount) AS invoiced
    FROM ({YEAR_TO_DATE_SPEND}) WHERE monthly_billed GROUP BY ALL
), range(31) t(days_in)
WHERE invoiced <> 0 AND spend_date <= least(last_day(month_start), DATE '2026-08-17')"""

WEEKLY_SPEND_AMORTIZED = f"""
SELECT *, sum(amount) OVER (PARTITION BY org_id, provider ORDER BY week_end) AS cumulative
FROM (
    SELECT org_id, provider, spend_date + ((12 - isodow(spend_date)) % 7)::INT AS week_end, sum(amount) AS amount
    FROM ({AMORTIZED_DAYS}) GROUP BY ALL
)"""

PROVIDER_COMPARISON = f"""
WITH paths AS (
    SELECT *, annual_budget::DOUBLE / 12 AS monthly_budget
    FROM ({MONTHLY_FORECAST}) JOIN ({CURRENT_METRICS}) USING (org_id, provider)
)
SELECT org_id, 'budget' AS chart_mode, provider, month_no, 100 * cumulative / annual_budget AS path_value,
    monthly_budget
FROM paths WHERE annual_budget > 0
UNION ALL
SELECT org_id, 'usd', provider, month_no, cumulative, monthly_budget FROM paths WHERE currency IN ('USD', '')"""

SERIES_AVERAGES = f"""
SELECT org_id, series_kind, series_name, count(*) AS point_count, avg(amount) AS mean_amount
FROM (
    SELECT org_id, 'provider_weekly' AS series_kind, provider AS series_name, amount FROM ({WEEKLY_SPEND})
    UNION ALL SELECT org_id, 'provider_weekly', provider, amount FROM ({WEEKLY_SPEND_AMORTIZED})
    UNION ALL SELECT org_id, 'view_daily', view_name, round(sum(cost), 4) AS amount
    FROM workload_rows GROUP BY org_id, view_name, usage_date HAVING amount <> 0
)
GROUP BY ALL HAVING count(*) >= 2"""

FORECAST_BACKTEST = f"""
WITH days AS (
    SELECT * FROM ({DAILY_TOTALS}) WHERE spend_date BETWEEN DATE '2026-01-01' AND DATE '2026-07-31'
), trials AS (
    SELECT *, day(last_day(month_start)) AS month_days, month_start + day_no::INT - 1 AS today
    FROM (
        SELECT org_id, provider, date_trunc('month', spend_date)::DATE AS month_start, sum(amount) AS actual
        FROM days GROUP BY ALL
    ), range(1, 32) t(day_no)
    WHERE day_no <= month_days
), known AS (
    SELECT trials.*, coalesce(sum(amount), 0)::DOUBLE AS ytd,
        coalesce(sum(amount) FILTER (spend_date >= month_start), 0)::DOUBLE AS mtd,
        count(*) FILTER (spend_date >= month_start) AS days_with_rows
    FROM trials LEFT JOIN days
        ON days.org_id = trials.org_id AND days.provider = trials.provider AND spend_date <= today
    GROUP BY ALL
)
SELECT org_id, provider, month_start, actual,
    avg(abs(CASE WHEN days_with_rows > 0 THEN mtd / days_with_rows * month_days ELSE 0 END - actual))
        AS month_rate_error,
    avg(abs(mtd + ytd / dayofyear(today) * (month_days - day_no) - actual)) AS year_rate_error
FROM known GROUP BY ALL"""

SPEND_STORE_AUDIT = """
WITH days AS (
    SELECT org_id, provider, spend_date, count(*) AS row_count, sum(amount) AS amount,
        count(*) FILTER (service = '') AS totals, count(DISTINCT coalesce(nullif(currency, ''), 'USD')) AS units
    FROM spend GROUP BY ALL
)
SELECT org_id, provider, spend_date, issue, row_count, amount
FROM (
    SELECT *, 'unknown_provider' AS issue FROM days ANTI JOIN providers USING (provider)
    UNION ALL SELECT *, 'total_beside_services' FROM days WHERE totals BETWEEN 1 AND row_count - 1
    UNION ALL SELECT *, 'mixed_currency' FROM days WHERE units > 1
    UNION ALL SELECT *, 'invoice_off_first' FROM days
    WHERE day(spend_date) > 1 AND provider IN (SELECT provider FROM providers WHERE monthly_billed)
)
UNION ALL
SELECT org_id, provider, spend_date, 'repeated_key', count(*), sum(amount)
FROM (FROM spend QUALIFY count(*) OVER (PARTITION BY org_id, provider, spend_date, service) > 1)
GROUP BY org_id, provider, spend_date"""

SPEND_COVERAGE_GAPS = f"""
WITH covered AS (
    SELECT DISTINCT org_id, provider, if(monthly_billed, INTERVAL 1 MONTH, INTERVAL 1 DAY) AS step,
        date_trunc(if(monthly_billed, 'month', 'day'), spend_date) AS period
    FROM ({KNOWN_PROVIDER_SPEND}) WHERE spend_date <= DATE '2026-08-17'
), periods AS (
    SELECT org_id, provider, unnest(generate_series(min(period), TIMESTAMP '2026-08-17', step)) AS period
    FROM covered GROUP BY org_id, provider, step
), marked AS (
    SELECT *, count(step) OVER (PARTITION BY org_id, provider ORDER BY period) AS covered_before,
        count(step) OVER (PARTITION BY org_id, provider) AS covered_in_all
    FROM periods LEFT JOIN covered USING (org_id, provider, period)
)
SELECT org_id, provider, min(period)::DATE AS first_missing, max(period)::DATE AS last_missing,
    count(*)::INT AS missing_periods, covered_before = covered_in_all AS is_trailing
FROM marked WHERE step IS NULL GROUP BY org_id, provider, covered_before, covered_in_all"""

STORE_RECONCILIATION = f"""
WITH days AS (
    SELECT org_id, provider, spend_date, sum(kept) AS kept, sum(raw) AS raw, abs(sum(kept) - sum(raw)) AS gap
    FROM (
        SELECT org_id, provider, spend_date, amount AS kept, 0::DECIMAL(28, 10) AS raw
        FROM spend WHERE provider IN ('gcp', 'aws')
        UNION ALL SELECT org_id, provider, spend_date, 0, amount::DECIMAL(28, 10) FROM ({GCP_DAILY_SPEND})
        UNION ALL SELECT org_id, provider, spend_date, 0, amount::DECIMAL(28, 10) FROM ({AWS_DAILY_SPEND})
    )
    GROUP BY org_id, provider, spend_date
)
SELECT org_id, provider, date_trunc('month', spend_date)::DATE AS month_start, sum(kept) AS stored_amount,
    sum(raw) AS raw_amount, sum(kept - raw) AS difference, (count(*) FILTER (gap >= 0.01))::INT AS days_differing,
    first(spend_date ORDER BY gap DESC, spend_date) FILTER (gap >= 0.01) AS worst_day
FROM days GROUP BY ALL"""

MULTI_YEAR_TRENDS = """
WITH months AS (
    SELECT org_id, provider, date_trunc('month', spend_date)::DATE AS month_start, sum(amount) AS amount,
        sum(amount) FILTER (spend_date NOT BETWEEN DATE '2025-08-18' AND DATE '2025-08-31') AS comparable
    FROM (FROM spend_archive UNION ALL FROM spend) SEMI JOIN providers USING (provider)
    WHERE spend_date <= DATE '2026-08-17' GROUP BY ALL
)
SELECT org_id, provider, this.month_start, this.amount,
    sum(other.amount) FILTER (date_diff('month', other.month_start, this.month_start) < 12) AS trailing_amount,
    (count(*) FILTER (date_diff('month', other.month_start, this.month_start) < 12))::INT AS trailing_months,
    sum(other.comparable) FILTER (date_diff('month', other.month_start, this.month_start) = 12) AS year_ago_amount,
    CASE WHEN year_ago_amount > 0 THEN this.amount::DOUBLE / year_ago_amount::DOUBLE END AS year_ratio
FROM months this JOIN months other USING (org_id, provider)
WHERE other.month_start <= this.month_start
GROUP BY org_id, provider, this.month_start, this.amount"""
