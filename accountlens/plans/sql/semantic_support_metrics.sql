WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
), facts AS (
    SELECT account_id, status, resolution, overrun FROM timed
    UNION ALL BY NAME
    SELECT account_id, bot_txn FROM telemetry_daily
)
SELECT industry, count(*) FILTER (status NOT IN ('Closed', 'Resolved')) AS open_case_count,
    avg(resolution) / 60 AS avg_resolution_hours, avg((overrun > 0)::INT) AS sla_breach_rate,
    avg(bot_txn) AS avg_bot_transactions
FROM facts LEFT JOIN accounts USING (account_id)
GROUP BY industry
