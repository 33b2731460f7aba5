SELECT account_id, account_name, count(*) AS total_cases,
    avg(coalesce(closed_at::DATE, DATE '2026-07-01') - opened_at::DATE) AS avg_days_open,
    count(*) FILTER (priority <> initial_priority) AS priority_changes,
    count(*) FILTER (created_at >= DATE '2026-04-02') AS recent_cases,
    recent_cases > 5 AS repeat_caller,
    100 * avg((date_diff('minute', opened_at, resolved_at) <= 1440)::INT) AS one_day_pct
FROM accounts JOIN support_cases USING (account_id)
GROUP BY account_id, account_name HAVING total_cases >= 3
