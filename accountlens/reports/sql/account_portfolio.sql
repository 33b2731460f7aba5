WITH bought AS (
    SELECT account_id, sku, sum(total_price) AS investment FROM opportunity_lines GROUP BY ALL
), deployed AS (
    SELECT account_id, sku, count(DISTINCT serial_num) AS units,
        min(service_end_at) FILTER (service_end_at >= TIMESTAMP '2026-07-01') AS next_service_end
    FROM install_base GROUP BY ALL
)
SELECT account_id, sku, product_name, coalesce(investment, 0) AS investment,
    coalesce(units, 0) AS deployed_units, next_service_end
FROM (SELECT * FROM bought FULL JOIN deployed USING (account_id, sku))
JOIN accounts USING (account_id)
LEFT JOIN products USING (sku)
WHERE sku IS NOT NULL
