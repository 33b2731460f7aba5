SELECT tenant_id, account_id, account_name, sku, feature, entitled_qty, used_qty, months_left,
    100 * used_qty::DOUBLE / entitled_qty AS utilization_pct,
    coalesce(months_left <= 6, false) AS renewal_soon
FROM usage_monthly LEFT JOIN accounts USING (account_id)
WHERE month_start = (SELECT max(month_start) FROM usage_monthly)
    AND sign(5 * used_qty - 4 * entitled_qty) * sign(entitled_qty) > 0
