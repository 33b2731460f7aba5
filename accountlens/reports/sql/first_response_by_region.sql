SELECT region, count(*) AS total_cases,
    count(*) FILTER (date_diff('minute', opened_at, first_response_at) <= 60) AS within_hour,
    100 * within_hour / total_cases AS hour_response_pct
FROM support_cases LEFT JOIN accounts USING (account_id) GROUP BY region
