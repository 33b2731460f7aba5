WITH targets(priority, minutes) AS (
    VALUES ('P1 - Critical', 30), ('P2 - High', 120), ('P3 - Medium', 480), ('P4 - Low', 1440)
), waits AS (
    SELECT priority, date_diff('minute', opened_at, first_response_at) AS wait FROM support_cases
)
SELECT priority, avg(wait) AS avg_response_min, count(*) AS total_cases,
    count(*) FILTER (wait <= minutes) AS met_target,
    100 * met_target / total_cases AS met_target_pct
FROM waits LEFT JOIN targets USING (priority) GROUP BY priority
