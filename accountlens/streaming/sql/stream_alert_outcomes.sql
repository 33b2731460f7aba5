WITH windows AS (
    SELECT d.account_id, d.observation_date,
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
    SELECT account_id, observation_date AS detected_on, signal
    FROM windows
    QUALIFY signal IS NOT NULL AND signal IS DISTINCT FROM
        lag(signal) OVER (PARTITION BY account_id ORDER BY observation_date)
), cases AS (
    SELECT account_id, case_id, created_at,
        CASE WHEN sku LIKE '%-BOT' THEN 'bot-defense' WHEN sku LIKE '%-WAF' THEN 'waf'
            WHEN sku LIKE '%-MESH' THEN 'capacity' WHEN sku LIKE '%-LB' THEN 'load-balancer'
            WHEN sku LIKE '%-DNS' THEN 'dns' END AS category
    FROM support_cases
)
SELECT d.account_id, detected_on, signal,
    CASE WHEN case_id IS NOT NULL THEN 'confirmed'
        WHEN detected_on < DATE '2026-06-01' THEN 'expired' ELSE 'pending' END AS outcome,
    case_id, created_at AS case_created_at, created_at::DATE - detected_on AS lead_days
FROM detections d LEFT JOIN cases c ON c.account_id = d.account_id AND category = signal
    AND created_at::DATE - detected_on BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY d.account_id, detected_on ORDER BY created_at, case_id) = 1
