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
), rules(signal, gauge, threshold, ending) AS (
    VALUES ('bot-defense', 'bot_txn', 300000, '-BOT'), ('waf', 'waf', 25, '-WAF'),
        ('capacity', 'endpoints', 150, '-MESH'), ('load-balancer', 'http_lb', 40, '-LB'),
        ('dns', 'dns_zones', 7, '-DNS')
), favourites AS (
    SELECT account_id, coalesce(signal, 'other') AS top_category
    FROM support_cases LEFT JOIN rules ON suffix(sku, ending)
    GROUP BY account_id, top_category
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, top_category) = 1
), judged AS (
    SELECT dominant_signal, top_category, if(dominant_signal = top_category, 100, 0) AS hit,
        avg(hit) OVER (PARTITION BY dominant_signal) AS signal_match_pct,
        avg(hit) OVER () AS overall_match_pct
    FROM signals JOIN favourites USING (account_id)
)
SELECT dominant_signal, top_category, count(*) AS accounts, signal_match_pct, overall_match_pct
FROM judged GROUP BY ALL
