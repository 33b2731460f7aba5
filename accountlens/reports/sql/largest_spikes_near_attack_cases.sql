SELECT row_number() OVER (ORDER BY bot_txn DESC, waf DESC, account_id, observation_date, case_id)
        AS rank,
    account_id, case_id, case_num, created_at, observation_date, waf, bot_txn, account_name
FROM support_cases JOIN accounts USING (account_id) JOIN telemetry_daily USING (account_id)
WHERE abs(observation_date - created_at::DATE) <= 1
    AND sub_area IN ('DDoS', 'WAF Policy', 'Bot Management')
QUALIFY rank <= 20
