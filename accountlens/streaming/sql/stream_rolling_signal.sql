WITH windows AS (
    SELECT d.account_id, d.observation_date, count(*) AS window_rows,
        avg(bot_txn) AS avg_bot_txn, avg(waf) AS avg_waf,
        avg(endpoints) AS avg_endpoints, avg(http_lb) AS avg_http_lb,
        avg(dns_zones) AS avg_dns_zones,
        CASE WHEN avg_bot_txn > 300000 THEN 'bot-defense' WHEN avg_waf > 25 THEN 'waf'
            WHEN avg_endpoints > 150 THEN 'capacity' WHEN avg_http_lb > 40 THEN 'load-balancer'
            WHEN avg_dns_zones > 7 THEN 'dns' END AS signal
    FROM (SELECT DISTINCT account_id, observation_date FROM telemetry_daily) d
    JOIN telemetry_daily t ON t.account_id = d.account_id
        AND d.observation_date - t.observation_date BETWEEN 0 AND 59
    GROUP BY d.account_id, d.observation_date
)
SELECT * EXCLUDE (signal), coalesce(signal, 'load-balancer') AS dominant_signal FROM windows
