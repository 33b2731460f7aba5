WITH volume AS (
    SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS cases_opened,
        count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) AS high_cases
    FROM support_cases WHERE created_at IS NOT NULL GROUP BY ALL
), months AS (
    SELECT volume.*, avg(bot_txn) AS avg_bot_txn, avg(waf) AS avg_waf,
        avg(endpoints) AS avg_endpoints
    FROM volume LEFT JOIN telemetry_daily ON date_trunc('month', observation_date) = month
    GROUP BY ALL
)
SELECT m.*, earlier.cases_opened AS prev_cases, earlier.avg_bot_txn AS prev_bot_txn,
    earlier.avg_waf AS prev_waf, 100 * (m.cases_opened - prev_cases) / prev_cases AS growth_pct
FROM months m ASOF LEFT JOIN months earlier ON m.month > earlier.month
