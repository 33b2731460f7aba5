WITH counts(table_name, actual_rows, expected_rows) AS (
    SELECT 'accounts', count(*), count(DISTINCT t) FROM accounts t
    UNION ALL
    SELECT 'sales_users', count(*), count(DISTINCT t) FROM sales_users t
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT t) FROM products t
    UNION ALL
    SELECT 'opportunities', count(*), count(DISTINCT t) FROM opportunities t
    UNION ALL
    SELECT 'opportunity_lines', count(*), count(DISTINCT t) FROM opportunity_lines t
    UNION ALL
    SELECT 'support_cases', count(*), count(DISTINCT t) FROM support_cases t
    UNION ALL
    SELECT 'install_base', count(*), count(DISTINCT t) FROM install_base t
    UNION ALL
    SELECT 'tenant_subscriptions', count(*), count(DISTINCT t) FROM tenant_subscriptions t
    UNION ALL
    SELECT 'telemetry_daily', count(*), count(DISTINCT t) FROM telemetry_daily t
    UNION ALL
    SELECT 'usage_monthly', count(*), count(DISTINCT t) FROM usage_monthly t
    UNION ALL
    SELECT 'bot_traffic', count(*), count(DISTINCT t) FROM bot_traffic t
    UNION ALL
    SELECT 'call_files', count(*), count(DISTINCT t) FROM call_files t
)
SELECT *, if(actual_rows = expected_rows, 'PASS', 'FAIL') AS status FROM counts
