"""DuckDB reference SQL for the queries in ``budgets``, as of 2026-08-17."""

KNOWN_PROVIDER_SPEND = "SELECT * FROM spend JOIN providers USING (provider)"

POSITIVE_BUDGETS = """
SELECT org_id, provider, annual_budget, alert_threshold FROM budgets WHERE budget_year = 2026 AND annual_budget > 0"""

SNAPSHOT_METRICS = f"""
WITH dates AS (
    SELECT least(last_day(make_date(2026, month_no, 1)), DATE '2026-08-17') AS as_of FROM range(1, 9) t(month_no)
), sums AS (
    SELECT org_id, provider, display_name, sort_order, monthly_billed, as_of, day(last_day(as_of)) AS month_days,
        first(currency ORDER BY spend_date, service, currency) AS first_currency,
        coalesce(sum(amount) FILTER (spend_date BETWEEN date_trunc('month', as_of) AND as_of), 0) AS monthly_spend,
        coalesce(sum(amount) FILTER (spend_date BETWEEN DATE '2026-01-01' AND as_of), 0) AS ytd,
        coalesce(sum(amount) FILTER (date_diff('month', spend_date, as_of) = 1), 0) AS last_month,
        count(DISTINCT spend_date) FILTER (spend_date BETWEEN date_trunc('month', as_of) AND as_of) AS days_with_rows
    FROM ({KNOWN_PROVIDER_SPEND}), dates
    GROUP BY ALL
)
SELECT sums.*, positive.annual_budget, positive.alert_threshold,
    coalesce(nullif(budgets.currency, ''), first_currency) AS currency,
    last_month::DOUBLE / day(as_of - day(as_of)::INT) AS last_month_avg_daily,
    CASE WHEN monthly_billed THEN month_days WHEN days_with_rows = 0 THEN day(as_of) ELSE days_with_rows END::INT
        AS days_elapsed_in_month,
    monthly_spend::DOUBLE / days_elapsed_in_month AS current_month_avg_daily,
    current_month_avg_daily * month_days AS monthly_projected,
    ytd::DOUBLE * 365 / dayofyear(as_of) AS burn_rate_31_dec,
    burn_rate_31_dec / positive.annual_budget::DOUBLE AS budget_utilization,
    positive.alert_threshold > 0 AND budget_utilization >= positive.alert_threshold AS budget_alert
FROM sums
LEFT JOIN ({POSITIVE_BUDGETS}) positive USING (org_id, provider)
LEFT JOIN (FROM budgets WHERE budget_year = 2026) budgets USING (org_id, provider)"""

CURRENT_METRICS = f"SELECT * FROM ({SNAPSHOT_METRICS}) WHERE as_of = DATE '2026-08-17'"

SPEND_METRICS = f"""
SELECT org_id, provider, currency, monthly_spend, ytd, last_month_avg_daily, days_elapsed_in_month,
    current_month_avg_daily
FROM ({CURRENT_METRICS})"""

SPEND_RUN_RATE = f"""
SELECT org_id, provider, monthly_projected, monthly_projected * 12 AS yearly_based_on_this_month,
    ytd::DOUBLE / 229 AS daily_rate, 136 AS days_remaining_in_year, burn_rate_31_dec,
    monthly_spend::DOUBLE / 31 * 12 / 365 AS daily_avg_over_one_year, days_elapsed_in_month < 31 AS partial_month
FROM ({CURRENT_METRICS})"""

BUDGET_PROJECTION = f"""
SELECT org_id, provider, ytd, annual_budget, alert_threshold,
    CASE WHEN annual_budget > 0 THEN burn_rate_31_dec END AS projected_year_total, budget_utilization,
    annual_budget::DOUBLE - burn_rate_31_dec AS remaining, budget_alert
FROM ({CURRENT_METRICS})"""

BUDGET_RUNWAY = f"""
WITH runway AS (
    SELECT *, CASE WHEN ytd > 0 THEN (annual_budget - ytd)::DOUBLE * 229 / ytd::DOUBLE ELSE 0 END AS days
    FROM ({CURRENT_METRICS}) WHERE annual_budget > 0
)
SELECT org_id, provider, days AS days_until_budget_exhausted, days / 30.4375 AS months_until_budget_exhausted,
    CASE WHEN ytd > 0 AND trunc(days) BETWEEN DATE '0001-01-01' - as_of AND DATE '9999-12-31' - as_of
        THEN as_of + trunc(days)::INT END AS budget_exhausted_date,
    CASE WHEN ytd <= 0 THEN 'no_burn' WHEN days <= 0 THEN 'already_spent' WHEN days < 136 THEN 'at_risk' ELSE 'ok' END
        AS status
FROM runway"""

MONTHLY_SNAPSHOTS = f"""
SELECT org_id, provider, as_of, strftime(as_of, '%Y-%m') AS label, monthly_spend, ytd, last_month_avg_daily,
    days_elapsed_in_month, monthly_projected, burn_rate_31_dec, budget_utilization, budget_alert
FROM ({SNAPSHOT_METRICS})"""

PORTFOLIO_TOTALS = f"""
SELECT org_id, as_of,
    coalesce(sum(monthly_spend) FILTER (dollars), 0) AS monthly_spend,
    coalesce(sum(ytd) FILTER (dollars), 0) AS ytd,
    coalesce(sum(burn_rate_31_dec) FILTER (dollars), 0) AS burn_rate_31_dec,
    coalesce(sum(burn_rate_31_dec) FILTER (dollars AND annual_budget > 0), 0) AS projected_year_total,
    coalesce(sum(annual_budget) FILTER (dollars), 0) AS annual_budget,
    (count(*) FILTER (budget_alert))::INT AS alert_count
FROM (SELECT *, currency IN ('USD', '') AS dollars FROM ({SNAPSHOT_METRICS}))
GROUP BY org_id, as_of"""

BUDGET_ALERT_DIGEST = f"""
SELECT org_id, as_of, count(*)::INT AS alert_count,
    ':rotating_light: *Cloud budget alerts*' || chr(10) || string_agg(
        printf('• *%s*: projected %.0f / budget %.0f (%.1f%% utilization)',
            display_name, burn_rate_31_dec, annual_budget::DOUBLE, 100 * budget_utilization) || chr(10),
        '' ORDER BY sort_order) AS message
FROM ({CURRENT_METRICS}) WHERE budget_alert
GROUP BY org_id, as_of"""

BUDGET_ALERT_HISTORY = f"""
WITH days AS (
    SELECT b.*, day_no, DATE '2025-12-31' + day_no::INT AS spend_date
    FROM ({POSITIVE_BUDGETS}) b, range(1, 230) t(day_no)
), checks AS (
    SELECT *, (sum(amount) OVER (PARTITION BY org_id, provider ORDER BY day_no))::DOUBLE * 365 / day_no
        / annual_budget::DOUBLE AS utilization
    FROM days LEFT JOIN (SELECT org_id, provider, spend_date, sum(amount) AS amount FROM ({KNOWN_PROVIDER_SPEND}) GROUP BY ALL)
        USING (org_id, provider, spend_date)
), alerts AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY org_id, provider ORDER BY day_no) AS stretch
    FROM checks WHERE alert_threshold > 0 AND utilization >= alert_threshold
)
SELECT org_id, provider, min(spend_date) AS first_day, max(spend_date) AS last_day, count(*)::INT AS day_count,
    max(utilization) AS peak_utilization, max(day_no) = 229 AS still_open
FROM alerts GROUP BY org_id, provider, stretch"""

BUDGET_UPSERT = """
WITH requested AS (
    SELECT org_id, provider, coalesce(budget_year, year(timezone('UTC', requested_at)))::INT AS budget_year,
        amount AS annual_budget, coalesce(currency, 'USD') AS currency,
        coalesce(alert_threshold, 0.9) AS alert_threshold, requested_at, request_id
    FROM budget_requests WHERE amount > 0 AND provider IN (SELECT provider FROM providers)
)
SELECT org_id, provider, budget_year, annual_budget, currency, alert_threshold
FROM (FROM requested UNION ALL BY NAME FROM budgets)
QUALIFY row_number() OVER (
    PARTITION BY org_id, provider, budget_year ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1"""
