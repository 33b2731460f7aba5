SELECT competitor, count(*) AS deal_count, sum(amount) AS total_amount
FROM opportunities WHERE is_closed AND NOT is_won AND competitor IS NOT NULL
GROUP BY competitor
