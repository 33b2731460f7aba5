SELECT tenant_id, event_date,
    coalesce(sum(txn_count) FILTER (action_type = 'block'), 0)::BIGINT AS blocked,
    coalesce(sum(txn_count) FILTER (action_type = 'allow'), 0)::BIGINT AS allowed,
    coalesce(sum(txn_count) FILTER (action_type = 'challenge'), 0)::BIGINT AS challenged,
    coalesce(sum(txn_count) FILTER (action_type = 'monitor'), 0)::BIGINT AS monitored,
    coalesce(sum(txn_count), 0)::BIGINT AS total,
    100 * blocked / nullif(total, 0) AS block_rate_pct,
    coalesce(block_rate_pct > 50, false) AS is_anomaly
FROM bot_traffic GROUP BY tenant_id, event_date
