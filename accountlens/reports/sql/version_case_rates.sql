SELECT software_version, family, count(DISTINCT serial_num) AS deployed,
    count(DISTINCT case_id) AS case_count,
    count(DISTINCT case_id) FILTER (c.sku LIKE 'APL-%') AS appliance_cases,
    100 * case_count / deployed AS case_rate_pct
FROM install_base LEFT JOIN support_cases c USING (account_id)
GROUP BY software_version, family HAVING deployed >= 3
