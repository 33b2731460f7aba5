WITH renewals AS (
    SELECT is_won, account_id IN (
        SELECT account_id FROM support_cases WHERE priority = 'P1 - Critical') AS has_p1
    FROM opportunities WHERE deal_type = 'Renewal' AND is_closed
)
SELECT if(has_p1, 'Has P1 Cases', 'No P1 Cases') AS p1_category, count(*) AS renewals,
    count(*) FILTER (is_won) AS renewals_won, 100 * renewals_won / count(*) AS win_rate_pct
FROM renewals GROUP BY p1_category
