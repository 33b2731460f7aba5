SELECT product_name, count(*) FILTER (area = 'Security') AS security_cases
FROM support_cases GROUP BY product_name HAVING security_cases > 0
