WITH pairs AS (
    SELECT account_id, consumption_pattern, account_name, avg(utilization_pct) AS avg_utilization
    FROM accounts LEFT JOIN tenant_subscriptions USING (account_id) GROUP BY ALL
), indicators AS (
    SELECT account_id, consumption_pattern, account_name,
        (SELECT count(*) FROM support_cases c
            WHERE c.account_id = p.account_id AND created_at >= DATE '2026-01-02') AS recent_cases,
        avg_utilization,
        (SELECT count(*) FROM opportunities o
            WHERE o.account_id = p.account_id AND stage = 'Closed Lost') AS lost_deals
    FROM pairs p
)
SELECT * FROM indicators WHERE recent_cases > 3 OR avg_utilization < 30
