SELECT md5(account_id::VARCHAR || serial_num) AS site_key, account_id, account_name, city,
    serial_num, 'SUB-' || serial_num AS subscription_num, sku, software_version,
    if(platform = 'Virtual', 'Virtual Edition', 'Appliance') AS edition,
    shipped_at::DATE AS ship_date, service_end_at
FROM install_base JOIN accounts USING (account_id)
