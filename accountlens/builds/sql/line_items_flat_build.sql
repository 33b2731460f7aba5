SELECT line_id, md5(line_id::VARCHAR || '-col') AS line_key, opportunity_id, opportunity_name,
    created_at, close_date, l.account_id, account_name, industry, region, district, territory,
    sku, quantity, total_price
FROM opportunity_lines l
JOIN opportunities USING (opportunity_id)
JOIN accounts a ON a.account_id = l.account_id
