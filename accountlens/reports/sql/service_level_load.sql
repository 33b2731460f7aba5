WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
)
SELECT service_level, count(*) AS total_cases, avg(resolution) / 60 AS avg_resolution_hours,
    count(*) FILTER (overrun > 0) AS sla_breaches, 100 * sla_breaches / total_cases AS breach_pct
FROM timed WHERE resolution IS NOT NULL GROUP BY service_level
