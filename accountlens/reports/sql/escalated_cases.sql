SELECT case_id, case_num, account_id, priority, title, initial_priority, account_name
FROM support_cases JOIN accounts USING (account_id)
WHERE priority IN ('P1 - Critical', 'P2 - High') AND initial_priority IN ('P3 - Medium', 'P4 - Low')
