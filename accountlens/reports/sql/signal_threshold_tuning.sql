WITH rules(signal, gauge, threshold, ending) AS (
    VALUES ('bot-defense', 'bot_txn', 300000, '-BOT'), ('waf', 'waf', 25, '-WAF'),
        ('capacity', 'endpoints', 150, '-MESH'), ('load-balancer', 'http_lb', 40, '-LB'),
        ('dns', 'dns_zones', 7, '-DNS')
), readings AS (
    SELECT account_id, unnest(['bot_txn', 'waf', 'endpoints', 'http_lb', 'dns_zones']) AS gauge,
        unnest([bot_txn, waf, endpoints, http_lb, dns_zones]) AS reading
    FROM telemetry_daily
    WHERE observation_date BETWEEN DATE '2026-04-02' AND DATE '2026-05-31'
        AND account_id IS NOT NULL
), totals AS (
    SELECT account_id, gauge, sum(reading) AS total, count(reading) AS n FROM readings GROUP BY ALL
), trials AS (
    SELECT signal, threshold_pct,
        coalesce(100 * total > threshold_pct * threshold * n, false) AS flagged,
        EXISTS (
            SELECT 1 FROM support_cases c
            WHERE c.account_id = totals.account_id AND suffix(sku, ending)
                AND date_trunc('month', created_at) = DATE '2026-06-01'
        ) AS filed
    FROM (SELECT *, unnest(range(50, 151, 10)) AS threshold_pct FROM rules)
    LEFT JOIN totals USING (gauge)
), scores AS (
    SELECT signal, threshold_pct, count(*) FILTER (flagged AND filed) AS tp,
        count(*) FILTER (flagged AND NOT filed) AS fp,
        count(*) FILTER (filed AND NOT flagged) AS fn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM trials GROUP BY signal, threshold_pct
)
SELECT *, row_number() OVER (PARTITION BY signal ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
FROM scores
