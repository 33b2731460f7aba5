WITH sundays AS (SELECT DATE '2026-04-12' + 7 * n::INT AS snapshot_date FROM range(12) t(n))
SELECT snapshot_date, line_id, opportunity_id,
    CASE WHEN is_closed OR snapshot_date >= DATE '2026-06-03' THEN stage
        WHEN snapshot_date < DATE '2026-05-06' THEN 'Discovery'
        WHEN stage IN ('Proposal Sent', 'Negotiation') THEN 'Technical Evaluation'
        ELSE stage END AS stage,
    close_date, sku, total_price, account_name, territory, region
FROM opportunity_lines
JOIN opportunities o USING (opportunity_id)
JOIN accounts a ON a.account_id = o.account_id
JOIN sundays ON NOT is_closed OR (is_closed AND snapshot_date <= close_date)
