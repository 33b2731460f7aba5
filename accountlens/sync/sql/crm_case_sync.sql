SELECT case_id, account_name, left(coalesce(title, ''), 255) AS subject,
    CASE WHEN status = 'In Progress' THEN 'Working'
        WHEN status = 'Waiting on Customer' THEN 'On Hold'
        WHEN status IN ('Resolved', 'Closed') THEN 'Closed' ELSE 'New' END AS crm_status,
    if(priority IN ('P1 - Critical', 'P2 - High', 'P4 - Low'), priority[6:], 'Medium')
        AS crm_priority,
    left(concat('Product: ', product_name, chr(10), 'Area: ', area, ' > ', sub_area, chr(10),
        'Original Created Date: ', strftime(created_at, '%Y-%m-%d %H:%M:%S'), chr(10),
        'Priority: ', priority, chr(10), 'Type: ', case_type, chr(10), chr(10),
        'Issue: ', title), 32000) AS description
FROM support_cases JOIN accounts USING (account_id)
WHERE case_num NOT LIKE '0%'
