WITH reported AS (
    SELECT DISTINCT tenant_id, observation_date AS last_observation
    FROM telemetry_daily
    WHERE tenant_id IN (SELECT tenant_id FROM tenant_subscriptions JOIN accounts USING (account_id)
                        WHERE received_flag = 'Y')
), followed AS (
    SELECT *,
        lead(last_observation) OVER (PARTITION BY tenant_id ORDER BY last_observation) AS returned_on
    FROM reported
)
SELECT *, coalesce(returned_on, DATE '2026-07-01') - last_observation AS days_silent,
    if(returned_on IS NULL, 'open', 'closed') AS status, days_silent > 7 AS is_alert
FROM followed WHERE days_silent > 1
