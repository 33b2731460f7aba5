SELECT account_id, account_name, industry, a.region, full_name AS ae_name,
    count(*) AS appliance_cases
FROM accounts a
ANTI JOIN tenant_subscriptions USING (account_id)
JOIN support_cases USING (account_id)
LEFT JOIN sales_users ON user_id = ae_user_id
WHERE a.territory IS NOT NULL AND sku LIKE 'APL-%'
GROUP BY ALL
