WITH figures AS (
    SELECT account_id, account_name, annual_revenue,
        (SELECT count(*) FROM support_cases c WHERE c.account_id = a.account_id
            AND status NOT IN ('Closed', 'Resolved')) AS open_cases,
        EXISTS (SELECT 1 FROM tenant_subscriptions s WHERE s.account_id = a.account_id
            AND consumption_pattern IN ('Declining', 'New')) AS weak_consumption,
        (SELECT sum(arr) FROM opportunities o WHERE o.account_id = a.account_id
            AND close_date >= DATE '2025-07-01') AS active_arr
    FROM accounts a
)
SELECT * FROM figures WHERE open_cases > 5 OR (weak_consumption AND open_cases > 0)
