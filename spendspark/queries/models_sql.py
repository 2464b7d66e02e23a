"""DuckDB reference SQL for the expected results of the closed-form models as of 2026-08-17."""

from spendspark.queries.gcp_sql import EXPORT_ROWS
from spendspark.queries.spend_sql import DAILY_TOTALS

SPEND_ANOMALIES = f"""
WITH days AS (SELECT * REPLACE (amount::DECIMAL(34, 12) AS amount) FROM ({DAILY_TOTALS})), pairs AS (
    SELECT days.*, earlier.amount AS earlier_amount,
        median(earlier.amount) OVER (PARTITION BY days.org_id, days.provider, days.spend_date) AS middle
    FROM days JOIN days earlier ON earlier.org_id = days.org_id AND earlier.provider = days.provider
        AND days.spend_date - earlier.spend_date BETWEEN 1 AND 28
), baselines AS (
    SELECT org_id, provider, spend_date, amount, middle, median(abs(earlier_amount - middle)) AS spread
    FROM pairs GROUP BY ALL HAVING count(*) >= 14
)
SELECT org_id, provider, spend_date, amount, middle::DOUBLE AS baseline_median, spread::DOUBLE AS baseline_spread,
    (amount - middle)::DOUBLE / spread::DOUBLE AS score
FROM baselines WHERE spread > 0 AND amount - middle > 5 * spread"""

SEASONAL_SPEND_FORECAST = f"""
WITH weekdays AS (
    SELECT org_id, provider, isodow(spend_date) AS weekday, count(*) AS days, avg(x) AS mean_x, avg(y) AS mean_y,
        covar_pop(y, x) * days AS sxy, var_pop(x) * days AS sxx
    FROM (SELECT *, spend_date - DATE '2026-08-17' AS x, amount::DOUBLE AS y FROM ({DAILY_TOTALS}))
    WHERE x <= 0 GROUP BY org_id, provider, weekday
), fits AS (
    SELECT org_id, provider, sum(sxy) / sum(sxx) AS daily_trend, sum(days)::INT AS training_days
    FROM weekdays GROUP BY ALL HAVING count(*) = 7 AND min(days) >= 4
), ahead AS (
    SELECT x, DATE '2026-08-17' + x::INT AS forecast_day, isodow(forecast_day) AS weekday FROM range(1, 137) t(x)
)
SELECT org_id, provider, date_trunc('month', forecast_day)::DATE AS month_start,
    sum(greatest(mean_y + daily_trend * (x - mean_x), 0)) AS forecast, daily_trend, training_days
FROM fits JOIN weekdays USING (org_id, provider) JOIN ahead USING (weekday) GROUP BY ALL"""

LATE_COST_NOWCAST = f"""
WITH known AS (
    SELECT org_id, usage_date, gross, timezone('America/Los_Angeles', export_time)::DATE AS arrived_on
    FROM ({EXPORT_ROWS}) WHERE cost > 0 AND arrived_on <= DATE '2026-08-17'
), curve AS (
    SELECT DATE '2026-08-17' - age::INT AS usage_date,
        sum(if(arrived_on - known.usage_date <= age, gross, 0))::DOUBLE / sum(gross)::DOUBLE AS completeness
    FROM known, range(48) t(age) WHERE known.usage_date < DATE '2026-06-01' GROUP BY age
)
SELECT org_id, usage_date, sum(gross) AS known_cost, completeness,
    sum(gross)::DOUBLE / nullif(completeness, 0) AS estimated_cost
FROM known LEFT JOIN curve USING (usage_date)
WHERE usage_date BETWEEN DATE '2026-07-01' AND DATE '2026-08-17' GROUP BY org_id, usage_date, completeness"""
