SELECT account_id, observation_date, series, avg(reading) AS value, count(*) AS readings
FROM (
    UNPIVOT telemetry_daily
    ON http_lb AS 'Load Balancers', waf AS 'Security Rules', endpoints AS 'Endpoints',
        dns_zones AS 'DNS Zones'
    INTO NAME series VALUE reading
)
WHERE account_id IS NOT NULL AND observation_date >= DATE '2026-04-02'
GROUP BY ALL
