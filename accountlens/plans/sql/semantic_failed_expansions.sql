SELECT row_number() OVER (ORDER BY amount DESC, opportunity_id) AS rank, opportunity_id,
    opportunity_name, account_name, loss_reason, competitor, amount
FROM opportunities JOIN accounts USING (account_id)
WHERE deal_type = 'Expansion' AND is_closed AND NOT is_won
QUALIFY rank <= 20
