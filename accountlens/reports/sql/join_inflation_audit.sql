WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
), open_cases AS (
    SELECT account_id, case_id FROM timed WHERE status NOT IN ('Closed', 'Resolved')
), blocks AS (
    SELECT tenant_id, coalesce(sum(txn_count) FILTER (action_type = 'block'), 0) AS blocks
    FROM bot_traffic GROUP BY tenant_id
), joined(figure, account_id, item, amount) AS (
    SELECT 'open_cases', account_id, case_id::VARCHAR, 1::DECIMAL(28, 2)
    FROM open_cases LEFT JOIN tenant_subscriptions USING (account_id)
    UNION ALL
    SELECT 'sla_breaches', account_id, case_id::VARCHAR, 1
    FROM timed LEFT JOIN tenant_subscriptions USING (account_id) WHERE overrun > 0
    UNION ALL
    SELECT 'won_arr', account_id, opportunity_id::VARCHAR, arr
    FROM opportunities LEFT JOIN support_cases USING (account_id) WHERE is_won
    UNION ALL
    SELECT 'active_arr', account_id, opportunity_id::VARCHAR, arr
    FROM opportunities LEFT JOIN open_cases USING (account_id)
    LEFT JOIN tenant_subscriptions USING (account_id) WHERE close_date >= DATE '2025-07-01'
    UNION ALL
    SELECT 'total_blocks', account_id, tenant_id, blocks::BIGINT
    FROM tenant_subscriptions JOIN blocks USING (tenant_id)
    LEFT JOIN support_cases USING (account_id)
), figures(figure, account_id, value, legacy_value) AS (
    SELECT figure, account_id, sum(amount), sum(total)
    FROM (SELECT figure, account_id, item, amount, sum(amount) AS total FROM joined GROUP BY ALL)
    GROUP BY ALL
    UNION ALL
    SELECT 'account_arr', account_id, sum(arr), sum(DISTINCT arr) FROM opportunities GROUP BY ALL
    UNION ALL
    SELECT 'lost_amount', account_id, sum(amount), sum(DISTINCT amount)
    FROM opportunities WHERE is_closed AND NOT is_won GROUP BY ALL
)
SELECT account_id, account_name, figure, value::DOUBLE AS value,
    legacy_value::DOUBLE AS legacy_value
FROM accounts JOIN figures USING (account_id) WHERE value <> legacy_value
