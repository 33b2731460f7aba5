WITH closed AS (
    SELECT account_id, if(is_won, 1, 0) AS won,
        (SELECT count(*) FROM support_cases c WHERE c.account_id = o.account_id) AS cases
    FROM opportunities o WHERE deal_type = 'Expansion' AND is_closed
), segments AS (
    SELECT account_id, 'all' AS segment FROM closed
    UNION
    SELECT account_id, 'owns ' || family FROM opportunity_lines JOIN products USING (sku)
    WHERE family IS NOT NULL
)
SELECT segment, count(*) AS deals, avg(won) AS win_rate,
    if(min(cases) < max(cases) AND min(won) < max(won), corr(cases, won), NULL) AS case_correlation
FROM closed JOIN segments USING (account_id) GROUP BY segment
