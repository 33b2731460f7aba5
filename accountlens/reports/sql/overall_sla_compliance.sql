WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
)
SELECT count(overrun) AS total_cases, count(*) FILTER (overrun <= 0) AS within_sla,
    total_cases - within_sla AS breached,
    100 * within_sla / nullif(total_cases, 0) AS sla_compliance_pct
FROM timed
