WITH signals AS (
    SELECT account_id, avg(bot_txn) AS avg_bot_txn, avg(waf) AS avg_waf,
        avg(endpoints) AS avg_endpoints, avg(http_lb) AS avg_http_lb,
        avg(dns_zones) AS avg_dns_zones,
        CASE WHEN avg_bot_txn > 300000 THEN 'bot-defense' WHEN avg_waf > 25 THEN 'waf'
            WHEN avg_endpoints > 150 THEN 'capacity' WHEN avg_http_lb > 40 THEN 'load-balancer'
            WHEN avg_dns_zones > 7 THEN 'dns' ELSE 'load-balancer' END AS dominant_signal
    FROM telemetry_daily
    WHERE observation_date >= DATE '2026-04-02' AND account_id IS NOT NULL
    GROUP BY account_id
), purchases AS (
    SELECT account_id, coalesce(sum(total_price), 0) AS revenue, count(DISTINCT sku) AS products
    FROM accounts LEFT JOIN opportunity_lines USING (account_id) GROUP BY account_id
), support AS (
    SELECT account_id, count(case_id) AS total_cases,
        count(*) FILTER (status IN ('Open', 'In Progress')) AS open_cases,
        count(*) FILTER (status = 'Resolved') AS resolved_cases
    FROM accounts LEFT JOIN support_cases USING (account_id) GROUP BY account_id
), selling AS (
    SELECT account_id, coalesce(sum(amount) FILTER (NOT is_closed), 0) AS open_amount,
        coalesce(sum(amount) FILTER (is_won), 0) AS won_amount,
        count(*) FILTER (stage = 'Closed Lost') AS lost_deals, count(*) FILTER (is_won) AS won
    FROM accounts LEFT JOIN opportunities USING (account_id) GROUP BY account_id
)
SELECT account_id, account_name, full_name AS ae_name, revenue, products, total_cases, open_cases,
    resolved_cases, open_amount, won_amount, lost_deals,
    100 * won / greatest(won + lost_deals, 1) AS win_rate_pct, dominant_signal AS signal
FROM accounts
JOIN purchases USING (account_id)
JOIN support USING (account_id)
JOIN selling USING (account_id)
LEFT JOIN signals USING (account_id)
LEFT JOIN sales_users ON user_id = ae_user_id
