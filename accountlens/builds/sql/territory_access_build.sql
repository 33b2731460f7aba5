SELECT a.territory, user_id, email, if(role_name LIKE 'AE%', 'AE', 'SE') AS permitted_role,
    count(*) AS accounts
FROM accounts a JOIN sales_users ON user_id = ae_user_id OR user_id = se_user_id
WHERE a.territory IS NOT NULL
GROUP BY ALL
