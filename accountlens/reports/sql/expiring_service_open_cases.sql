SELECT case_id, case_num, account_id, account_name, priority, title,
    count(DISTINCT serial_num) AS expiring_assets, min(service_end_at) AS first_service_end,
    min(service_end_at)::DATE - DATE '2026-07-01' AS days_to_expiry
FROM support_cases JOIN accounts USING (account_id) JOIN install_base USING (account_id)
WHERE service_end_at BETWEEN TIMESTAMP '2026-07-01' AND TIMESTAMP '2026-09-29'
    AND status NOT IN ('Closed', 'Resolved') AND priority IN ('P1 - Critical', 'P2 - High')
GROUP BY ALL
