WITH filled AS (
    SELECT 'accounts' AS name, count(*) AS n, count(COLUMNS(*)) FROM accounts
    UNION ALL BY NAME
    SELECT 'sales_users' AS name, count(*) AS n, count(COLUMNS(*)) FROM sales_users
    UNION ALL BY NAME
    SELECT 'products' AS name, count(*) AS n, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'opportunities' AS name, count(*) AS n, count(COLUMNS(*)) FROM opportunities
    UNION ALL BY NAME
    SELECT 'opportunity_lines' AS name, count(*) AS n, count(COLUMNS(*)) FROM opportunity_lines
    UNION ALL BY NAME
    SELECT 'support_cases' AS name, count(*) AS n, count(COLUMNS(*)) FROM support_cases
    UNION ALL BY NAME
    SELECT 'install_base' AS name, count(*) AS n, count(COLUMNS(*)) FROM install_base
    UNION ALL BY NAME
    SELECT 'tenant_subscriptions' AS name, count(*) AS n, count(COLUMNS(*)) FROM tenant_subscriptions
    UNION ALL BY NAME
    SELECT 'telemetry_daily' AS name, count(*) AS n, count(COLUMNS(*)) FROM telemetry_daily
    UNION ALL BY NAME
    SELECT 'usage_monthly' AS name, count(*) AS n, count(COLUMNS(*)) FROM usage_monthly
    UNION ALL BY NAME
    SELECT 'bot_traffic' AS name, count(*) AS n, count(COLUMNS(*)) FROM bot_traffic
    UNION ALL BY NAME
    SELECT 'call_files' AS name, count(*) AS n, count(COLUMNS(*)) FROM call_files
)
SELECT name AS table_name, column_name, n AS row_count, n - filled AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (name, n)) INTO NAME column_name VALUE filled)
