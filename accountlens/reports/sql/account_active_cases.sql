SELECT case_id, account_id, case_num, priority, title, product_name, created_at,
    row_number() OVER (PARTITION BY account_id ORDER BY priority, case_id) AS position
FROM support_cases JOIN accounts USING (account_id)
WHERE status IN ('Open', 'In Progress')
