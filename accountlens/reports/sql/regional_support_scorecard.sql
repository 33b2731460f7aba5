WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
)
SELECT region, count(*) AS total_cases, count(DISTINCT account_id) AS accounts,
    avg(response) AS avg_response_min, avg(resolution) / 60 AS avg_resolution_hours,
    count(*) FILTER (overrun > 0) AS sla_breaches,
    count(*) FILTER (status NOT IN ('Closed', 'Resolved')
        AND priority IN ('P1 - Critical', 'P2 - High')) AS open_high_cases
FROM timed JOIN accounts USING (account_id) GROUP BY region
