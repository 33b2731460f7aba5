SELECT count(*) AS total_cases, count(*) FILTER (is_open) AS open_cases,
    count(*) FILTER (is_open AND priority = 'P1 - Critical') AS open_p1_cases,
    avg(date_diff('hour', opened_at, resolved_at)) AS avg_resolution_hours
FROM (SELECT *, status NOT IN ('Closed', 'Resolved') AS is_open FROM support_cases)
WHERE created_at >= DATE '2025-07-01'
