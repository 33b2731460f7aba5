WITH timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
), formulas AS (
    SELECT product_name,
        avg(resolution) / 60 AS "resolution_hours standard",
        avg(date_diff('minute', opened_at, closed_at)) / 60 AS "resolution_hours close",
        avg(date_diff('hour', opened_at, resolved_at)) AS "resolution_hours hour_cut",
        avg(date_diff('hour', opened_at, coalesce(resolved_at, TIMESTAMP '2026-07-01')))
            AS "resolution_hours to_date",
        100 * avg((overrun <= 0)::INT) AS "sla_pct standard",
        100 * avg((resolution <= 1440)::INT) AS "sla_pct one_day",
        avg(if(response <= 60, 100, 0)) AS "sla_pct hour_response",
        avg(if(response <= CASE priority WHEN 'P1 - Critical' THEN 30 WHEN 'P2 - High' THEN 120
            WHEN 'P3 - Medium' THEN 480 WHEN 'P4 - Low' THEN 1440 END, 100, 0))
            AS "sla_pct tiered_response",
        count(*) FILTER (status NOT IN ('Closed', 'Resolved'))::DOUBLE AS "open_cases standard",
        count(*) FILTER (status IN ('Open', 'In Progress'))::DOUBLE AS "open_cases active"
    FROM timed GROUP BY product_name
), figures AS (
    SELECT product_name, split_part(name, ' ', 1) AS metric, split_part(name, ' ', 2) AS variant,
        value
    FROM formulas UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (product_name))))
)
SELECT f.*, f.value - standard.value AS delta
FROM figures f
JOIN figures standard ON standard.variant = 'standard' AND standard.metric = f.metric
    AND standard.product_name IS NOT DISTINCT FROM f.product_name
