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
), timed AS (
    SELECT *,
        date_diff('minute', opened_at, first_response_at) AS response,
        date_diff('minute', opened_at, resolved_at) AS resolution,
        resolution - CASE priority WHEN 'P1 - Critical' THEN 240 WHEN 'P2 - High' THEN 480
            WHEN 'P3 - Medium' THEN 1440 ELSE 2880 END AS overrun
    FROM support_cases
), health AS (
    SELECT account_id, max(consumption_pattern) AS pattern, max(utilization_pct) AS utilization
    FROM tenant_subscriptions GROUP BY account_id
), spreads AS (
    SELECT account_id,
        coalesce(stddev_samp(COLUMNS('^(http_lb|waf|bot_txn|endpoints)$')), 0) AS "stddev_\1"
    FROM telemetry_daily WHERE observation_date >= DATE '2026-05-02' GROUP BY account_id
), fits AS (
    SELECT account_id, regr_slope(COLUMNS('^(http_lb|waf|bot_txn|endpoints|dns_zones)$'),
        observation_date - DATE '2026-04-02') AS "slope_\1"
    FROM telemetry_daily WHERE observation_date >= DATE '2026-04-02' GROUP BY account_id
), slopes AS (
    SELECT account_id,
        if(isfinite(COLUMNS('slope')) AND abs(COLUMNS('slope')) > 1e-9, COLUMNS('slope'), 0)
    FROM fits
), support AS (
    SELECT account_id, count(*) AS total_cases,
        count(*) FILTER (status IN ('Open', 'In Progress')) AS open_cases,
        count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) AS escalations,
        avg(resolution) / 60 AS hours, count(*) FILTER (overrun > 0) AS sla_breaches
    FROM timed WHERE created_at >= DATE '2026-01-02' GROUP BY account_id
)
SELECT account_id, dominant_signal, avg_http_lb, avg_waf, avg_bot_txn, avg_endpoints,
    avg_dns_zones, stddev_http_lb, stddev_waf, stddev_bot_txn, stddev_endpoints, slope_http_lb,
    slope_waf, slope_bot_txn, slope_endpoints, slope_dns_zones,
    coalesce(total_cases, 0) AS total_cases, coalesce(open_cases, 0) AS open_cases,
    coalesce(escalations, 0) AS escalations, coalesce(hours, 0) AS avg_resolution_hours,
    coalesce(sla_breaches, 0) AS sla_breaches, coalesce(utilization, 0)::DOUBLE AS utilization_pct,
    if(pattern = 'Declining', 1, 0) AS target
FROM signals
JOIN spreads USING (account_id)
JOIN slopes USING (account_id)
LEFT JOIN support USING (account_id)
LEFT JOIN health USING (account_id)
