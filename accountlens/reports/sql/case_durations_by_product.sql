SELECT product_name, count(*) AS total_cases, avg(resolution) / 60 AS avg_resolution_hours,
    avg(resolution) FILTER (priority = 'P1 - Critical') / 60 AS avg_p1_resolution_hours,
    count(closed_at) AS closed_cases,
    avg(date_diff('minute', opened_at, closed_at)) / 60 AS avg_close_hours
FROM (SELECT *, date_diff('minute', opened_at, resolved_at) AS resolution FROM support_cases)
GROUP BY product_name
