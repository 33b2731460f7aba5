SELECT account_id, tenant_id, sku, feature,
    100 * used_qty::DOUBLE / nullif(entitled_qty, 0) AS usage_pct, months_left
FROM usage_monthly JOIN accounts USING (account_id)
WHERE month_start = (SELECT max(month_start) FROM usage_monthly)
