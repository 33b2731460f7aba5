SELECT territory, district, region,
    printf('GA-%04d', row_number() OVER (ORDER BY territory, district, region)) AS area_id,
    'AMER-' || region || '-'
        || row_number() OVER (PARTITION BY region ORDER BY territory, district) AS area_code,
    'DIS-' || region AS district_id, 'REG-' || region AS region_id, count(*) AS accounts
FROM accounts
WHERE territory IS NOT NULL
GROUP BY territory, district, region
