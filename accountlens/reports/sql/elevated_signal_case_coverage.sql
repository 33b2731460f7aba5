WITH rules(signal, gauge, threshold, ending) AS (
    VALUES ('bot-defense', 'bot_txn', 300000, '-BOT'), ('waf', 'waf', 25, '-WAF'),
        ('capacity', 'endpoints', 150, '-MESH'), ('load-balancer', 'http_lb', 40, '-LB'),
        ('dns', 'dns_zones', 7, '-DNS')
), elevated AS (
    SELECT account_id, signal, ending, avg(reading) AS mean_value
    FROM (UNPIVOT telemetry_daily ON bot_txn, waf, endpoints, http_lb, dns_zones
        INTO NAME gauge VALUE reading)
    JOIN rules USING (gauge)
    WHERE observation_date >= DATE '2026-05-02'
    GROUP BY account_id, signal, ending, threshold HAVING mean_value > threshold
)
SELECT e.account_id, signal, account_name, mean_value, count(case_id) AS matching_cases,
    count(*) FILTER (status IN ('Open', 'In Progress')) AS open_matching_cases
FROM elevated e
JOIN accounts USING (account_id)
LEFT JOIN support_cases c ON c.account_id = e.account_id AND suffix(sku, ending)
GROUP BY ALL
