SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS cases_opened,
    count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) AS high_cases
FROM support_cases GROUP BY ALL
