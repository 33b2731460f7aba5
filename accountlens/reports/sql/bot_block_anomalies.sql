WITH days AS (
    SELECT tenant_id, event_date,
        coalesce(sum(txn_count) FILTER (action_type = 'block'), 0)::BIGINT AS blocked,
        coalesce(sum(txn_count) FILTER (action_type = 'allow'), 0)::BIGINT AS allowed,
        100 * blocked / nullif(sum(txn_count), 0) AS block_rate_pct
    FROM bot_traffic GROUP BY tenant_id, event_date
)
SELECT row_number() OVER (ORDER BY blocked DESC, tenant_id, event_date) AS rank, *
FROM days WHERE block_rate_pct > 50 QUALIFY rank <= 20
