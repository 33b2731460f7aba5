SELECT account_id, account_name, count(*) AS recent_cases
FROM accounts JOIN support_cases USING (account_id)
WHERE created_at >= DATE '2026-04-02' GROUP BY ALL HAVING recent_cases > 5
