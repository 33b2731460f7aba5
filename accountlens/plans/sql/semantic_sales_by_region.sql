WITH facts AS (
    SELECT region, 1 AS account FROM accounts
    UNION ALL BY NAME
    SELECT region, 1 AS deal, amount, arr, booking, is_won, is_closed
    FROM opportunities LEFT JOIN accounts USING (account_id)
    UNION ALL BY NAME
    SELECT region, total_price
    FROM opportunity_lines
    LEFT JOIN opportunities o USING (opportunity_id)
    LEFT JOIN accounts a ON a.account_id = o.account_id
)
SELECT region, sum(amount) AS total_amount, sum(arr) AS total_arr, sum(booking) AS total_bookings,
    count(deal) AS deal_count, avg(amount) AS average_deal_size,
    avg(if(is_won, 1, 0)) FILTER (is_closed) AS win_rate, sum(total_price) AS total_line_value,
    count(account) AS account_count
FROM facts GROUP BY region
