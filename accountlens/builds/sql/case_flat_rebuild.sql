SELECT case_id, case_num, account_id, title, status, priority, sku, opened_at, closed_at,
    a.territory, a.district, a.region, full_name AS territory_owner,
    coalesce(closed_at::DATE, DATE '2026-07-01') - opened_at::DATE AS open_days
FROM support_cases
LEFT JOIN accounts a USING (account_id)
LEFT JOIN sales_users ON user_id = ae_user_id
