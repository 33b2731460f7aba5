SELECT 'case_metrics_build' AS table_name, count(*) AS row_count FROM support_cases
UNION ALL
SELECT 'case_flat_rebuild', count(*) FROM support_cases
UNION ALL
SELECT 'rma_orders_build', count(*)
FROM support_cases JOIN accounts USING (account_id) WHERE area = 'Hardware'
UNION ALL
SELECT 'customer_assets_build', count(*) FROM install_base JOIN accounts USING (account_id)
UNION ALL
SELECT 'line_items_flat_build', count(*)
FROM opportunity_lines JOIN accounts USING (account_id) JOIN opportunities USING (opportunity_id)
UNION ALL
SELECT 'weekly_deal_snapshots', count(*)
FROM opportunities JOIN accounts USING (account_id) JOIN opportunity_lines USING (opportunity_id)
JOIN range(12) t(n) ON NOT is_closed OR (is_closed AND DATE '2026-04-12' + 7 * n::INT <= close_date)
UNION ALL
SELECT 'quotes_build', count(*) FROM opportunities
WHERE stage IN ('Proposal Sent', 'Negotiation', 'Renewal Pending', 'Closed Won', 'Closed Lost')
UNION ALL
SELECT 'territory_hierarchy_build', count(DISTINCT (territory, district, region))
FROM accounts WHERE territory IS NOT NULL
UNION ALL
SELECT 'territory_access_build', count(DISTINCT (a.territory, user_id))
FROM accounts a JOIN sales_users ON user_id = ae_user_id OR user_id = se_user_id
WHERE a.territory IS NOT NULL
