WITH placed AS (
    SELECT a.account_id, account_name, status, a.territory, u.territory AS engineer_territory
    FROM support_cases
    LEFT JOIN accounts a USING (account_id)
    LEFT JOIN sales_users u ON user_id = se_user_id
), compared AS (
    SELECT 'case_volume' AS metric, account_id, NULL AS territory,
        sum(count(*)) OVER (PARTITION BY account_name) AS standard_value, count(*) AS flat_value
    FROM placed
    WHERE account_id IS NOT NULL AND status NOT IN ('Closed', 'Resolved')
    GROUP BY account_id, account_name
    UNION ALL
    SELECT 'territory_load', NULL, territory, count_if(by_engineer), count_if(NOT by_engineer)
    FROM (
        SELECT territory, false AS by_engineer FROM placed
        UNION ALL
        SELECT engineer_territory, true FROM placed WHERE territory IS NOT NULL
    )
    GROUP BY territory
)
SELECT *, flat_value - standard_value AS delta FROM compared
