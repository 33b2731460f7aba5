WITH sales AS (
    SELECT sku, count(*) AS lines, sum(total_price) AS value FROM opportunity_lines GROUP BY sku
)
SELECT brand, count(p.sku) AS product_count, avg(list_price) AS average_list_price,
    coalesce(sum(lines), 0)::BIGINT AS line_count, sum(value) AS total_line_value
FROM products p FULL JOIN sales s ON p.sku = s.sku
GROUP BY brand
