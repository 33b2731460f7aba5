SELECT area, sub_area, count(*) AS total_cases FROM support_cases GROUP BY ALL
