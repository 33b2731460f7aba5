SELECT product_name, count(*) AS total_cases,
    avg(date_diff('minute', opened_at, resolved_at)) AS avg_resolution_min,
    count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) AS high_cases,
    100 * high_cases / total_cases AS high_pct
FROM support_cases GROUP BY product_name
