SELECT row_number() OVER (ORDER BY count(*) DESC, account_id) AS rank, account_id, account_name,
    region, count(*) AS open_cases,
    avg(coalesce(closed_at::DATE, DATE '2026-07-01') - opened_at::DATE) AS avg_days_open
FROM accounts JOIN support_cases USING (account_id)
WHERE status NOT IN ('Closed', 'Resolved')
GROUP BY account_id, account_name, region QUALIFY rank <= 10
