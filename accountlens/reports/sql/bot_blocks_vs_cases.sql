WITH filed AS (
    SELECT account_id, count(*) AS bot_cases FROM support_cases
    WHERE sub_area = 'Bot Management' GROUP BY account_id
)
SELECT account_id, account_name, bot_cases,
    coalesce(sum(txn_count) FILTER (action_type = 'block'), 0)::BIGINT AS total_blocks
FROM accounts
JOIN filed USING (account_id)
JOIN (SELECT DISTINCT account_id, tenant_id FROM tenant_subscriptions) USING (account_id)
JOIN bot_traffic USING (tenant_id)
GROUP BY ALL
