WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
), health AS (
    SELECT account_id, max(consumption_pattern) AS pattern, max(utilization_pct) AS utilization
    FROM tenant_subscriptions GROUP BY account_id
)
SELECT account_id, account_name, industry, region,
    count(*) FILTER (status NOT IN ('Closed', 'Resolved')) AS open_cases, count(*) AS total_cases,
    avg(resolution) / 60 AS avg_resolution_hours, count(*) FILTER (overrun > 0) AS sla_breaches,
    pattern AS consumption_trend, utilization AS utilization_pct
FROM accounts JOIN timed USING (account_id) LEFT JOIN health USING (account_id)
GROUP BY ALL HAVING open_cases > 0
