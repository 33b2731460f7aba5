SELECT case_id, case_num, account_name, created_at, count(*) AS near_rows,
    max(bot_txn) AS peak_bot_txn, max(waf) AS peak_waf,
    first(observation_date ORDER BY bot_txn DESC, observation_date)
        FILTER (bot_txn IS NOT NULL) AS peak_date
FROM support_cases JOIN accounts USING (account_id) JOIN telemetry_daily USING (account_id)
WHERE abs(observation_date - created_at::DATE) <= 1
    AND sub_area IN ('DDoS', 'WAF Policy', 'Bot Management')
GROUP BY ALL
