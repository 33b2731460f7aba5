SELECT se_user_id, a.region, any_value(full_name) AS se_name,
    count(DISTINCT account_id) AS accounts_covered, count(case_id) AS total_cases,
    count(*) FILTER (status NOT IN ('Closed', 'Resolved')
        AND priority IN ('P1 - Critical', 'P2 - High')) AS open_high_cases,
    total_cases / accounts_covered AS cases_per_account
FROM accounts a
LEFT JOIN support_cases USING (account_id)
LEFT JOIN sales_users ON user_id = se_user_id
WHERE a.territory IS NOT NULL
GROUP BY se_user_id, a.region
