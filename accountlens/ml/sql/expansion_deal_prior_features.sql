WITH examples AS (
    SELECT DISTINCT opportunity_id, l.account_id, sku AS candidate_sku, created_at::DATE AS as_of,
        (stage = 'Closed Won')::INT AS target, family, line_type, list_price
    FROM opportunity_lines l JOIN opportunities USING (opportunity_id) JOIN products USING (sku)
    WHERE deal_type = 'Expansion' AND stage IN ('Closed Won', 'Closed Lost')
        AND created_at IS NOT NULL AND l.account_id IN (SELECT account_id FROM accounts)
), moments AS (
    SELECT DISTINCT account_id, as_of FROM examples
), past AS (
    SELECT as_of, l.account_id, sku, sum(total_price) AS spend
    FROM opportunity_lines l JOIN opportunities USING (opportunity_id)
    JOIN (SELECT DISTINCT as_of FROM examples) ON created_at < as_of AND close_date < as_of
    WHERE stage = 'Closed Won' AND l.account_id IS NOT NULL
    GROUP BY ALL
), holdings AS (
    SELECT as_of, account_id, count(*) AS products_owned,
        count(*) FILTER (family = 'Appliance') AS appliance_count,
        count(*) FILTER (family = 'Cloud') AS cloud_count,
        count(*) FILTER (family = 'Proxy') AS proxy_count,
        count(*) FILTER (family = 'AI') AS ai_count, sum(spend) AS spend, list(family) AS families
    FROM past JOIN moments USING (as_of, account_id) LEFT JOIN products USING (sku)
    WHERE sku IS NOT NULL GROUP BY ALL
), buyers AS (
    SELECT as_of, count(DISTINCT account_id) AS buyers FROM past GROUP BY ALL
), owners AS (
    SELECT as_of, sku, count(*) AS owners FROM past GROUP BY ALL
), rates AS (
    SELECT as_of, sku, candidate_sku, count(*) / owners AS rate
    FROM (SELECT DISTINCT as_of, candidate_sku FROM examples)
    JOIN (SELECT as_of, account_id, sku AS candidate_sku FROM past) USING (as_of, candidate_sku)
    JOIN past USING (as_of, account_id) JOIN owners USING (as_of, sku)
    WHERE sku <> candidate_sku GROUP BY as_of, sku, candidate_sku, owners
), scores AS (
    SELECT as_of, account_id, candidate_sku, avg(rate) AS score
    FROM moments JOIN past USING (as_of, account_id) JOIN rates USING (as_of, sku) GROUP BY ALL
), signals AS (
    SELECT as_of, account_id, avg(bot_txn) AS bots, avg(waf) AS rules, avg(endpoints) AS ends,
        avg(http_lb) AS balancers, avg(dns_zones) AS zones,
        CASE WHEN bots > 300000 THEN 'bot-defense' WHEN rules > 25 THEN 'waf'
            WHEN ends > 150 THEN 'capacity' WHEN balancers > 40 THEN 'load-balancer'
            WHEN zones > 7 THEN 'dns' ELSE 'load-balancer' END AS signal
    FROM moments JOIN telemetry_daily USING (account_id)
    WHERE as_of - observation_date BETWEEN 1 AND 60 GROUP BY as_of, account_id
), support AS (
    SELECT as_of, account_id, count(*) AS cases,
        count(*) FILTER (priority IN ('P1 - Critical', 'P2 - High')) AS severe
    FROM moments JOIN support_cases USING (account_id)
    WHERE as_of - created_at::DATE BETWEEN 1 AND 180 GROUP BY ALL
), billed AS (
    SELECT as_of, account_id, max(used_qty::DOUBLE / nullif(entitled_qty, 0)) AS utilization,
        min(months_left) AS months_left
    FROM moments JOIN usage_monthly USING (account_id)
    WHERE date_diff('month', month_start, as_of) = 1 GROUP BY ALL
)
SELECT opportunity_id, account_id, candidate_sku, as_of, target,
    coalesce(COLUMNS('^(products_owned|(appliance|cloud|proxy|ai)_count)$'), 0),
    coalesce(spend, 0) AS total_spend, coalesce(balancers, 0) AS avg_http_lb,
    coalesce(rules, 0) AS avg_waf, coalesce(bots, 0) AS avg_bot_txn,
    coalesce(ends, 0) AS avg_endpoints, coalesce(zones, 0) AS avg_dns_zones,
    coalesce(signal, 'unknown') AS dominant_signal, coalesce(cases, 0) AS case_count,
    coalesce(severe, 0) AS high_cases, coalesce(utilization, 0) AS max_utilization,
    coalesce(months_left, 12) AS min_months_left, family, line_type,
    coalesce(list_price, 0) AS list_price, coalesce(owners / buyers, 0) AS popularity,
    if(family IN ('Appliance', 'Cloud', 'Proxy', 'AI') AND list_contains(families, family), 1, 0)
        AS owns_same_family,
    coalesce(score, 0) AS co_purchase_score
FROM examples
LEFT JOIN holdings USING (as_of, account_id)
LEFT JOIN signals USING (as_of, account_id)
LEFT JOIN support USING (as_of, account_id)
LEFT JOIN billed USING (as_of, account_id)
LEFT JOIN scores USING (as_of, account_id, candidate_sku)
LEFT JOIN (SELECT as_of, sku AS candidate_sku, owners FROM owners) USING (as_of, candidate_sku)
LEFT JOIN buyers USING (as_of)
