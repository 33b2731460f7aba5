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
SELECT rates.*, popularity AS candidate_popularity FROM rates JOIN owners ON sku = candidate_sku
