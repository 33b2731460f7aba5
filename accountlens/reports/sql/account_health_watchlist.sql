WITH health AS (
    SELECT account_id, max(consumption_pattern) AS pattern, max(utilization_pct) AS utilization
    FROM tenant_subscriptions GROUP BY account_id
), listed AS (
    SELECT account_id, account_name, region, count(case_id) AS total_cases,
        count(*) FILTER (status NOT IN ('Closed', 'Resolved')) AS open_cases,
        pattern AS consumption_pattern, utilization AS utilization_pct
    FROM accounts LEFT JOIN support_cases USING (account_id) LEFT JOIN health USING (account_id)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY open_cases DESC, account_id) AS rank, *
FROM listed QUALIFY rank <= 20
