WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
)
SELECT case_id, account_id, response AS response_min, resolution AS resolution_min,
    date_diff('minute', opened_at, closed_at) AS close_min, overrun AS sla_delta_min
FROM timed
