SELECT count(*) AS deal_count, sum(amount) AS total_amount
FROM opportunities WHERE deal_type = 'Expansion' AND NOT is_closed
