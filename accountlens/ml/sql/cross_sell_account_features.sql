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
), holdings AS (
    SELECT account_id, count(DISTINCT sku) AS products_owned,
        count(DISTINCT sku) FILTER (family = 'Appliance') AS appliance_count,
        count(DISTINCT sku) FILTER (family = 'Cloud') AS cloud_count,
        count(DISTINCT sku) FILTER (family = 'Proxy') AS proxy_count,
        count(DISTINCT sku) FILTER (family = 'AI') AS ai_count, sum(total_price) AS total_spend
    FROM opportunity_lines LEFT JOIN products USING (sku)
    WHERE sku IS NOT NULL GROUP BY account_id
), support AS (
    SELECT account_id, count(*) AS cases,
        count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) AS high_cases
    FROM support_cases WHERE created_at >= DATE '2026-01-02' GROUP BY account_id
), billed AS (
    SELECT account_id, max(used_qty::DOUBLE / nullif(entitled_qty, 0)) AS max_utilization,
        min(months_left) AS months_left
    FROM usage_monthly WHERE month_start = (SELECT max(month_start) FROM usage_monthly)
    GROUP BY account_id
)
SELECT account_id, coalesce(COLUMNS('^(products_owned|(appliance|cloud|proxy|ai)_count)$'), 0),
    coalesce(total_spend, 0) AS total_spend, coalesce(avg_http_lb, 0) AS avg_http_lb,
    coalesce(avg_waf, 0) AS avg_waf, coalesce(avg_bot_txn, 0) AS avg_bot_txn,
    coalesce(avg_endpoints, 0) AS avg_endpoints, coalesce(avg_dns_zones, 0) AS avg_dns_zones,
    coalesce(dominant_signal, 'unknown') AS dominant_signal, coalesce(cases, 0) AS case_count,
    coalesce(high_cases, 0) AS high_cases, coalesce(max_utilization, 0) AS max_utilization,
    coalesce(months_left, 12) AS min_months_left
FROM accounts
LEFT JOIN holdings USING (account_id)
LEFT JOIN signals USING (account_id)
LEFT JOIN support USING (account_id)
LEFT JOIN billed USING (account_id)
