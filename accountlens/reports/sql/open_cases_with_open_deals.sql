WITH backlog AS (
    SELECT account_id, count(*) AS open_cases FROM support_cases
    WHERE status NOT IN ('Closed', 'Resolved') GROUP BY account_id
)
SELECT account_id, account_name, open_cases, count(*) AS open_deals, sum(amount) AS open_amount,
    sum(DISTINCT amount) AS distinct_amount_sum
FROM accounts JOIN backlog USING (account_id) JOIN opportunities USING (account_id)
WHERE NOT is_closed GROUP BY ALL
