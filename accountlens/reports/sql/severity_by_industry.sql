SELECT industry, count(*) AS total_cases,
    count(*) FILTER (priority = 'P1 - Critical') AS p1_cases,
    100 * p1_cases / total_cases AS p1_pct
FROM support_cases JOIN accounts USING (account_id) GROUP BY industry
