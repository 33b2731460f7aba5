WITH readings AS (
    UNPIVOT telemetry_daily ON bot_txn, waf, endpoints, http_lb, dns_zones, tcp_lb, sites
    INTO NAME feature VALUE reading
), measured AS (
    SELECT tenant_id, date_trunc('month', observation_date)::DATE AS month_start, feature,
        count(DISTINCT observation_date) AS days_reported, avg(reading) AS mean_qty,
        max(reading) AS peak_qty
    FROM readings GROUP BY ALL
), billed AS (
    SELECT tenant_id, month_start, feature, max(entitled_qty) AS entitled_qty,
        min(months_left) AS months_left
    FROM usage_monthly GROUP BY ALL
)
SELECT *, 100 * mean_qty / nullif(entitled_qty, 0) AS utilization_pct
FROM measured LEFT JOIN billed USING (tenant_id, month_start, feature)
