SELECT DISTINCT account_id, http_lb, waf, account_name
FROM telemetry_daily JOIN accounts USING (account_id) ANTI JOIN support_cases USING (account_id)
WHERE current_flag = 'Y' AND http_lb > 20
