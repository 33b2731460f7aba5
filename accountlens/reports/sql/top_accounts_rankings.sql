WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
), measures(measure, account_id, value) AS (
    SELECT 'arr', account_id, sum(arr) FROM opportunities GROUP BY account_id
    UNION ALL
    SELECT 'open_cases', account_id, count(*) FROM timed
    WHERE status NOT IN ('Closed', 'Resolved') GROUP BY account_id
    UNION ALL
    SELECT 'sla_breaches', account_id, count(*) FROM timed
    WHERE overrun > 0 AND created_at >= DATE '2026-01-01' GROUP BY account_id
)
SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY value DESC, account_id) AS rank,
    account_id, account_name, value
FROM measures JOIN accounts USING (account_id)
WHERE value > 0 QUALIFY rank <= 10
