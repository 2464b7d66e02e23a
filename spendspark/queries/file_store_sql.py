"""DuckDB reference SQL for the spend JSON export."""

SPEND_JSON_EXPORT = """
SELECT org_id, provider,
    (row_number() OVER (PARTITION BY org_id, provider ORDER BY spend_date, spend.service, amount, currency))::INT
        AS record_no,
    spend_date, nullif(spend.service, '') AS service, amount, currency
FROM spend SEMI JOIN providers USING (provider)"""
