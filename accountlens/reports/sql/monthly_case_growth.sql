WITH months AS (
    SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS cases_opened,
        count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) AS high_cases
    FROM support_cases WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT m.*, earlier.cases_opened AS prev_cases,
    100 * (m.cases_opened - prev_cases) / prev_cases AS growth_pct
FROM months m ASOF LEFT JOIN months earlier ON m.month > earlier.month
