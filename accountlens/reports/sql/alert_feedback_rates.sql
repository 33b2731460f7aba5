WITH rules(signal, gauge, threshold, ending) AS (
    VALUES ('bot-defense', 'bot_txn', 300000, '-BOT'), ('waf', 'waf', 25, '-WAF'),
        ('capacity', 'endpoints', 150, '-MESH'), ('load-balancer', 'http_lb', 40, '-LB'),
        ('dns', 'dns_zones', 7, '-DNS')
), windows AS (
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
), detections AS (
    SELECT account_id, observation_date AS detected_on, signal,
        lag(signal) OVER (PARTITION BY account_id ORDER BY observation_date) AS previous_signal,
        CASE signal WHEN 'bot-defense' THEN avg_bot_txn WHEN 'waf' THEN avg_waf
            WHEN 'capacity' THEN avg_endpoints WHEN 'dns' THEN avg_dns_zones
            ELSE avg_http_lb END AS mean_value
    FROM windows
    QUALIFY signal IS NOT NULL AND signal IS DISTINCT FROM previous_signal
), filed AS (
    SELECT case_id, account_id, signal, created_at::DATE AS filed_on
    FROM support_cases JOIN rules ON suffix(sku, ending)
    WHERE account_id IS NOT NULL AND created_at IS NOT NULL
), follows AS (
    SELECT * FROM detections JOIN filed USING (account_id, signal)
    WHERE filed_on - detected_on BETWEEN 1 AND 30
), counts AS (
    SELECT signal,
        (SELECT count(*) FROM detections d WHERE d.signal = r.signal) AS detections,
        (SELECT count(DISTINCT (account_id, detected_on)) FROM follows f
            WHERE f.signal = r.signal) AS confirmed,
        (SELECT count(*) FROM filed f WHERE f.signal = r.signal) AS cases,
        (SELECT count(DISTINCT case_id) FROM follows f WHERE f.signal = r.signal) AS foreseen
    FROM rules r
)
SELECT *, confirmed / nullif(detections, 0) AS precision, foreseen / nullif(cases, 0) AS recall
FROM counts
