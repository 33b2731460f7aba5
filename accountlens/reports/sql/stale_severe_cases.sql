SELECT case_id, case_num, account_id, priority, title,
    date_diff('hour', opened_at, TIMESTAMP '2026-07-01') AS hours_open
FROM support_cases
WHERE opened_at < TIMESTAMP '2026-06-29' AND status NOT IN ('Closed', 'Resolved')
    AND priority IN ('P1 - Critical', 'P2 - High')
