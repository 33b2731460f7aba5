SELECT opportunity_id, account_id, opportunity_name, deal_type,
    if(stage LIKE '%Won%', 'Won', 'Lost') AS result, amount,
    format('${:,}', round_even(amount, 0)::BIGINT) AS amount_text,
    row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, opportunity_id) AS position
FROM opportunities JOIN accounts USING (account_id)
WHERE is_closed
