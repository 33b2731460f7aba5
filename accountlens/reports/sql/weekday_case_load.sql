SELECT strftime(created_at, '%a') AS day_name, isodow(created_at) AS position,
    count(*) AS cases_created,
    100 * count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) / count(*) AS high_pct
FROM support_cases WHERE created_at IS NOT NULL GROUP BY ALL
