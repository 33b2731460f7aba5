SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL SELECT 'sales_users', count(*) FROM sales_users
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'opportunities', count(*) FROM opportunities
UNION ALL SELECT 'opportunity_lines', count(*) FROM opportunity_lines
UNION ALL SELECT 'support_cases', count(*) FROM support_cases
UNION ALL SELECT 'install_base', count(*) FROM install_base
UNION ALL SELECT 'tenant_subscriptions', count(*) FROM tenant_subscriptions
UNION ALL SELECT 'telemetry_daily', count(*) FROM telemetry_daily
UNION ALL SELECT 'usage_monthly', count(*) FROM usage_monthly
UNION ALL SELECT 'bot_traffic', count(*) FROM bot_traffic
UNION ALL SELECT 'call_files', count(*) FROM call_files
