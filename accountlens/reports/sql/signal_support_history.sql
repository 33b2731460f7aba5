WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
), elevated AS (
    SELECT account_id, avg(dns_zones) AS mean_value FROM telemetry_daily
    WHERE observation_date >= DATE '2026-05-02' GROUP BY account_id HAVING mean_value > 7
)
SELECT account_id, account_name, mean_value, count(case_id) AS total_cases,
    count(*) FILTER (status NOT IN ('Closed', 'Resolved')) AS open_cases,
    count(*) FILTER (overrun > 0) AS sla_breaches, avg(resolution) / 60 AS avg_resolution_hours,
    max(created_at) AS latest_case_at
FROM accounts JOIN elevated USING (account_id) LEFT JOIN timed USING (account_id)
GROUP BY ALL
