SELECT CASE left(sku, 4) WHEN 'CLD-' THEN 'Cloud/SaaS' WHEN 'PRX-' THEN 'Cloud/SaaS'
        WHEN 'APL-' THEN 'Appliance' ELSE 'Other' END AS delivery_model,
    count(*) AS total_cases,
    avg(date_diff('hour', opened_at, coalesce(resolved_at, TIMESTAMP '2026-07-01')))
        AS avg_hours_open,
    count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) AS high_cases
FROM support_cases GROUP BY delivery_model
