WITH support AS (
    SELECT account_id, count(*) AS lifetime_cases,
        count(*) FILTER (status NOT IN ('Closed', 'Resolved')) AS open_cases,
        count(*) FILTER (area = 'Hardware') AS rma_count,
        avg(date_diff('minute', opened_at, resolved_at)) / 60 AS avg_resolution_hours
    FROM support_cases GROUP BY account_id
), losses AS (
    SELECT account_id, count(*) FILTER (stage = 'Closed Lost') AS lost_deals,
        sum(amount) FILTER (is_closed AND NOT is_won) AS lost_amount
    FROM opportunities GROUP BY account_id
), health AS (
    SELECT account_id, max(consumption_pattern) AS pattern, max(utilization_pct) AS utilization
    FROM tenant_subscriptions GROUP BY account_id
)
SELECT account_id, account_name,
    ae.full_name AS ae_name, se.full_name AS se_name, lifetime_cases, open_cases, rma_count,
    avg_resolution_hours, coalesce(lost_deals, 0) AS lost_deals, lost_amount,
    pattern AS usage_trend, utilization AS peak_utilization
FROM accounts a
JOIN support USING (account_id)
LEFT JOIN losses USING (account_id)
LEFT JOIN health USING (account_id)
LEFT JOIN sales_users ae ON ae.user_id = ae_user_id
LEFT JOIN sales_users se ON se.user_id = se_user_id
