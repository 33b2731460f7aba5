WITH rules(signal, gauge, threshold, ending) AS (
    VALUES ('bot-defense', 'bot_txn', 300000, '-BOT'), ('waf', 'waf', 25, '-WAF'),
        ('capacity', 'endpoints', 150, '-MESH'), ('load-balancer', 'http_lb', 40, '-LB'),
        ('dns', 'dns_zones', 7, '-DNS')
), measured AS (
    SELECT account_id, signal, gauge, ending, threshold,
        avg(reading) FILTER (observation_date >= DATE '2026-05-02') AS mean_value,
        regr_slope(reading, observation_date - DATE '2026-04-02') AS fitted
    FROM (UNPIVOT telemetry_daily ON bot_txn, waf, endpoints, http_lb, dns_zones
        INTO NAME gauge VALUE reading)
    JOIN rules USING (gauge)
    WHERE observation_date >= DATE '2026-04-02'
    GROUP BY ALL HAVING mean_value > threshold
), elevated AS (
    SELECT measured.*, account_name, if(isfinite(fitted) AND abs(fitted) > 1e-9, fitted, 0) AS slope,
        concat('Elevated ', signal, ' signal: the recent mean of ', gauge, ' is ',
            mean_value::DECIMAL(38, 4), ' against a threshold of ', threshold, ', and changes by ',
            slope::DECIMAL(38, 4), ' a day.') AS finding
    FROM measured JOIN accounts USING (account_id)
)
SELECT case_id, case_num, e.account_id, signal, gauge, threshold, mean_value, slope,
    coalesce(prefix(case_num, '0'), false) AS in_crm, finding AS comment
FROM elevated e
JOIN support_cases c ON c.account_id = e.account_id AND suffix(sku, ending)
WHERE status NOT IN ('Closed', 'Resolved')
