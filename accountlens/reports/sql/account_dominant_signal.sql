WITH signals AS (
    SELECT account_id, avg(bot_txn) AS avg_bot_txn, avg(waf) AS avg_waf,
        avg(endpoints) AS avg_endpoints, avg(http_lb) AS avg_http_lb,
        avg(dns_zones) AS avg_dns_zones,
        CASE WHEN avg_bot_txn > 300000 THEN 'bot-defense' WHEN avg_waf > 25 THEN 'waf'
            WHEN avg_endpoints > 150 THEN 'capacity' WHEN avg_http_lb > 40 THEN 'load-balancer'
            WHEN avg_dns_zones > 7 THEN 'dns' ELSE 'load-balancer' END AS dominant_signal
    FROM telemetry_daily
    WHERE observation_date >= DATE '2026-05-02' AND account_id IS NOT NULL
    GROUP BY account_id
)
SELECT account_id, account_name, signals.* EXCLUDE (account_id),
    count(*) OVER (PARTITION BY dominant_signal) AS accounts_with_signal
FROM signals LEFT JOIN accounts USING (account_id)
