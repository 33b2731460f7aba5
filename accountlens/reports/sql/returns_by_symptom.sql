SELECT sub_area AS symptom, count(*) AS rma_count, count(DISTINCT account_id) AS affected_accounts
FROM support_cases JOIN accounts USING (account_id)
WHERE area = 'Hardware' GROUP BY sub_area
