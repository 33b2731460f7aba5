SELECT brand, industry, full_name AS ae_name, count(*) AS line_count,
    sum(total_price) AS total_line_value
FROM opportunity_lines
LEFT JOIN products USING (sku)
LEFT JOIN opportunities o USING (opportunity_id)
LEFT JOIN accounts a ON a.account_id = o.account_id
LEFT JOIN sales_users ON user_id = ae_user_id
GROUP BY ALL
