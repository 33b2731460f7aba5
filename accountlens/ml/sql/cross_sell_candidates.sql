WITH owned AS (
    SELECT DISTINCT account_id, sku FROM opportunity_lines
    WHERE account_id IS NOT NULL AND sku IS NOT NULL
), owners AS (
    SELECT sku, count(*) AS owners,
        count(*) / (SELECT count(DISTINCT account_id) FROM opportunity_lines) AS popularity
    FROM owned GROUP BY sku
), rates AS (
    SELECT a.sku AS owned_sku, b.sku AS candidate_sku, count(*) AS both_owners,
        count(*) / any_value(o.owners) AS co_purchase_rate
    FROM owned a
    JOIN owned b ON a.account_id = b.account_id AND a.sku <> b.sku
    JOIN owners o ON o.sku = a.sku
    GROUP BY a.sku, b.sku
)
SELECT a.account_id, p.sku AS candidate_sku, p.family, p.line_type,
    coalesce(p.list_price, 0) AS list_price, coalesce(popularity, 0) AS popularity,
    EXISTS (
        SELECT 1 FROM owned o JOIN products held USING (sku)
        WHERE o.account_id = a.account_id AND held.family = p.family
            AND held.family IN ('Appliance', 'Cloud', 'Proxy', 'AI')
    )::INT AS owns_same_family,
    coalesce((
        SELECT avg(co_purchase_rate) FROM owned o JOIN rates r ON r.owned_sku = o.sku
        WHERE o.account_id = a.account_id AND r.candidate_sku = p.sku
    ), 0) AS co_purchase_score
FROM accounts a
JOIN products p ON p.sku NOT IN ('SUP-GOLD', 'SUP-BASE', 'SVC-SETUP', 'SVC-CLASS')
LEFT JOIN owners ON owners.sku = p.sku
ANTI JOIN owned ON owned.account_id = a.account_id AND owned.sku = p.sku
