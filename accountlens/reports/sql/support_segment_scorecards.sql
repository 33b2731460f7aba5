WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
), segmented AS (
    SELECT *, unnest(['region', 'territory', 'industry', 'service_level']) AS dimension,
        unnest([region, territory, industry, service_level]) AS segment
    FROM timed JOIN accounts USING (account_id)
)
SELECT dimension, segment, count(*) AS total_cases, count(DISTINCT account_id) AS accounts,
    count(*) FILTER (priority = 'P1 - Critical') AS p1_cases, avg(response) AS avg_response_min,
    avg(resolution) / 60 AS avg_resolution_hours,
    100 * count(*) FILTER (response <= 60) / count(*) AS hour_response_pct,
    count(*) FILTER (overrun > 0) AS sla_breaches
FROM segmented GROUP BY dimension, segment
