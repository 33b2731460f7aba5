SELECT s.tenant_id, s.account_id, account_name, max(observation_date) AS last_observation,
    DATE '2026-07-01' - last_observation AS days_silent
FROM tenant_subscriptions s
JOIN accounts USING (account_id)
JOIN telemetry_daily t ON t.tenant_id = s.tenant_id
WHERE received_flag = 'Y'
GROUP BY s.tenant_id, s.account_id, account_name
HAVING days_silent > 7
