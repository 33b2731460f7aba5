WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
)
SELECT product_name, count(*) AS total_cases, count(DISTINCT account_id) AS affected_accounts,
    count(*) FILTER (status NOT IN ('Closed', 'Resolved')) AS open_cases,
    count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) AS high_cases,
    avg(resolution) / 60 AS avg_resolution_hours, 100 * avg((overrun > 0)::INT) AS sla_breach_pct
FROM timed GROUP BY product_name
