SELECT deal_type, stage, count(*) AS deal_count, sum(amount) AS total_amount
FROM opportunities GROUP BY ALL
