"""Schemas and key columns of the input tables. Schemas are always explicit, never inferred."""

MONEY = "decimal(28,10)"
_LABELS = "array<struct<key: string, value: string>>"

SERIES_KEY = ["org_id", "provider"]
SNAPSHOT_KEY = [*SERIES_KEY, "as_of"]
DAY_KEY = [*SERIES_KEY, "spend_date"]
SPEND_KEY = [*DAY_KEY, "service"]
SPEND_COLUMNS = [*SPEND_KEY, "amount", "currency"]
BUDGET_KEY = [*SERIES_KEY, "budget_year"]

VIEW_KEY = ["org_id", "view_name"]
GROUP_KEY = [*VIEW_KEY, "group_name"]
GROUP_DAY_KEY = [*VIEW_KEY, "usage_date", "group_name"]
WORKLOAD_KEY = [*GROUP_DAY_KEY, "item"]

SPEND = f"org_id bigint, provider string, spend_date date, service string, amount {MONEY}, currency string"

BUDGETS = f"""
    org_id bigint, provider string, budget_year int, annual_budget {MONEY}, currency string,
    alert_threshold double"""

BUDGET_REQUESTS = f"""
    request_id bigint, org_id bigint, requested_at timestamp, provider string, budget_year int,
    amount {MONEY}, currency string, alert_threshold double"""

CREDIT_GRANTS = f"""
    grant_id bigint, org_id bigint, provider string, granted_on date, expires_on date,
    amount {MONEY}, currency string"""

PROVIDERS = "provider string, display_name string, sort_order int, monthly_billed boolean, default_format string"

WORKLOAD_ROWS = f"""
    org_id bigint, view_name string, usage_date date, group_name string, item string,
    cost {MONEY}, gross {MONEY}"""

WORKLOAD_ACCOUNTS = "linked_account string, org_id bigint, account_name string"

GCP_BILLING_EXPORT = f"""
    org_id bigint, export_time timestamp, usage_start_time timestamp,
    service struct<description: string>, sku struct<description: string>,
    project struct<id: string, labels: {_LABELS}>, location struct<region: string>,
    labels {_LABELS}, system_labels {_LABELS},
    cost double, cost_type string, credits array<struct<type: string, amount: double>>"""

AWS_LINE_ITEMS = f"""
    org_id bigint, posted_at timestamp, usage_start_time timestamp, linked_account string,
    service string, usage_type string, record_type string, region string, instance_type string,
    tags map<string, string>, cost_categories map<string, string>,
    unblended_cost {MONEY}, blended_cost {MONEY}, amortized_cost {MONEY},
    net_unblended_cost {MONEY}, net_amortized_cost {MONEY}, currency string,
    usage_quantity decimal(28,10), usage_unit string"""

CSV_FILES = """
    file_id bigint, org_id bigint, folder string, file_name string, dropped_at timestamp,
    period_month string, content string"""

CSV_PROFILES = """
    format_name string, provider string, date_aliases array<string>, date_layouts array<string>,
    amount_aliases array<string>, service_aliases array<string>, currency_aliases array<string>,
    summed boolean"""

COLLECTOR_RUNS = """
    run_id bigint, org_id bigint, provider string, started_at timestamp, window_start date, window_end date,
    responses array<struct<endpoint: string, request_key: string, status: int, body: string>>"""

STORE_FILES = "org_id bigint, file_path string, content string"

INPUT_TABLES = {
    "spend": SPEND,
    "spend_archive": SPEND,
    "credit_grants": CREDIT_GRANTS,
    "budgets": BUDGETS,
    "budget_archive": BUDGETS,
    "budget_requests": BUDGET_REQUESTS,
    "providers": PROVIDERS,
    "workload_rows": WORKLOAD_ROWS,
    "workload_accounts": WORKLOAD_ACCOUNTS,
    "gcp_billing_export": GCP_BILLING_EXPORT,
    "aws_line_items": AWS_LINE_ITEMS,
    "csv_files": CSV_FILES,
    "csv_profiles": CSV_PROFILES,
    "collector_runs": COLLECTOR_RUNS,
    "store_files": STORE_FILES,
}
