WITH ages AS (
    SELECT DATE '2026-07-01' - opened_at::DATE AS age
    FROM support_cases WHERE status NOT IN ('Closed', 'Resolved')
)
SELECT CASE WHEN age <= 7 THEN '0-7 days' WHEN age <= 14 THEN '8-14 days'
        WHEN age <= 30 THEN '15-30 days' WHEN age <= 60 THEN '31-60 days'
        ELSE '60+ days' END AS age_band,
    row_number() OVER (ORDER BY min(age)) AS position, count(*) AS case_count,
    min(age) AS min_age_days
FROM ages GROUP BY age_band
