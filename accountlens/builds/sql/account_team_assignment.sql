WITH assigned AS (
    SELECT account_id, region,
        ('0x' || left(md5(account_id::VARCHAR || 'team'), 8))::BIGINT % 3 + 1 AS k,
        if(region = 'Mountain', 'M1', region[1] || k) AS team_code
    FROM accounts WHERE region IN ('West', 'Mountain', 'Central', 'East')
)
SELECT account_id, team_code, ae.full_name AS ae_name, se.full_name AS se_name,
    sdr.full_name AS sdr_name, a.region || ' Territory ' || team_code AS territory,
    a.region || ' District' AS district,
    CASE a.region WHEN 'West' THEN 'Pacific' WHEN 'East' THEN 'Eastern' ELSE a.region END
        AS time_zone
FROM assigned a
JOIN sales_users ae ON ae.user_id = printf('USR-%s-AE', team_code)
JOIN sales_users se ON se.user_id = printf('USR-%s-SE', team_code)
JOIN sales_users sdr ON sdr.user_id = printf('USR-%s-SDR', team_code)
