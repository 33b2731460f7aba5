SELECT region, territory, count(*) AS total_cases,
    count(*) FILTER (priority = 'P1 - Critical') AS p1_cases,
    avg(coalesce(closed_at::DATE, DATE '2026-07-01') - opened_at::DATE) AS avg_days_open
FROM support_cases LEFT JOIN accounts USING (account_id) GROUP BY ALL
