SELECT account_id, account_name, avg(waf) AS mean_value
FROM accounts a JOIN telemetry_daily USING (account_id)
WHERE observation_date >= DATE '2026-05-02' AND NOT EXISTS (
    SELECT 1 FROM support_cases c
    WHERE c.account_id = a.account_id AND area = 'Security' AND status NOT IN ('Closed', 'Resolved')
)
GROUP BY ALL HAVING mean_value > 25
