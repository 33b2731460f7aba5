WITH severe AS (
    SELECT *, date_diff('hour', opened_at, TIMESTAMP '2026-07-01') AS hours_open,
        date_diff('minute', opened_at, first_response_at) AS response_min
    FROM support_cases WHERE priority IN ('P1 - Critical', 'P2 - High')
), findings AS (
    SELECT *, 'stale' AS finding FROM severe
    WHERE status NOT IN ('Closed', 'Resolved') AND hours_open > 48
    UNION ALL
    SELECT *, 'slow_response' FROM severe WHERE priority = 'P1 - Critical' AND response_min > 60
    UNION ALL
    SELECT *, 'escalated' FROM severe WHERE initial_priority IN ('P3 - Medium', 'P4 - Low')
)
SELECT case_id, finding, case_num, account_id, priority, title, hours_open, response_min
FROM findings
