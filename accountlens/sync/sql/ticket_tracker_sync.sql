SELECT case_id, if(status IN ('Open', 'In Progress'), 'open', 'closed') AS batch,
    left(concat(account_name, ' - ', title), 255) AS summary,
    concat('Customer: ', account_name, chr(10), 'Product: ', product_name, chr(10),
        'Area: ', area, ' > ', sub_area, chr(10), 'Priority: ', priority, chr(10),
        'Status: ', status, chr(10), chr(10), 'Issue: ', title) AS description
FROM support_cases JOIN accounts USING (account_id)
WHERE case_num NOT LIKE 'TKT-%'
