SELECT tenant_id, event_date,
    if(loaded_at::DATE - event_date > 1, 'correction', 'final') AS entry,
    if(loaded_at::DATE - event_date > 1, loaded_at::DATE, NULL) AS loaded_on,
    count(*) AS row_count,
    coalesce(sum(txn_count) FILTER (action_type = 'block'), 0)::BIGINT AS blocked,
    coalesce(sum(txn_count) FILTER (action_type = 'allow'), 0)::BIGINT AS allowed,
    coalesce(sum(txn_count), 0)::BIGINT AS total
FROM (SELECT DISTINCT * FROM bot_traffic)
GROUP BY ALL
