SELECT software_version, count(DISTINCT case_id) AS appliance_cases
FROM install_base JOIN support_cases c USING (account_id)
WHERE c.sku LIKE 'APL-%' GROUP BY software_version
