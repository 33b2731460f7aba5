SELECT priority, count(*) AS active_cases
FROM support_cases WHERE status IN ('Open', 'In Progress') GROUP BY priority
