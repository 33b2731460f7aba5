WITH staff AS (
    SELECT *, split_part(role_name, ' ', 1) AS role FROM sales_users
), facts AS (
    SELECT account_id, 1 AS account FROM accounts
    UNION ALL BY NAME
    SELECT account_id, case_id FROM support_cases
    UNION ALL BY NAME
    SELECT account_id, opportunity_id, if(NOT is_closed, amount, NULL) AS amount FROM opportunities
    UNION ALL BY NAME
    SELECT account_id, tenant_id FROM telemetry_daily
), visible AS (
    SELECT user_id, facts.*
    FROM staff u
    JOIN accounts a ON (role = 'MGR' AND a.territory = u.territory)
        OR (role = 'RVP' AND a.region = u.region)
        OR (role IN ('AE', 'SE', 'SDR', 'CSM')
            AND user_id IN (ae_user_id, se_user_id, sdr_user_id, csm_user_id))
    JOIN facts USING (account_id)
    UNION ALL
    SELECT user_id, facts.* FROM staff JOIN facts ON role = 'OPS'
)
SELECT user_id, count(account) AS accounts, count(case_id) AS cases,
    count(opportunity_id) AS deals, count(tenant_id) AS telemetry_rows,
    coalesce(sum(amount), 0) AS open_amount
FROM staff LEFT JOIN visible USING (user_id) GROUP BY user_id
