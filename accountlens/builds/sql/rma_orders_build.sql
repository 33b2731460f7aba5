SELECT case_id, printf('RMA%06d', row_number() OVER (ORDER BY case_id)) AS order_num, case_num,
    account_id, created_at AS ordered_at, created_at::DATE + 3 AS ship_date, sku AS system_part,
    sku || '-APL' AS appliance_part, sub_area AS symptom, city AS ship_to_city
FROM support_cases JOIN accounts USING (account_id)
WHERE area = 'Hardware'
