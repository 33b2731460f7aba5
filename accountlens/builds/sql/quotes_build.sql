WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY opportunity_id) AS n
    FROM opportunities
    WHERE stage IN ('Proposal Sent', 'Negotiation', 'Renewal Pending', 'Closed Won', 'Closed Lost')
)
SELECT opportunity_id, printf('QT%08d', n) AS quote_num,
    md5(printf('%d-quote-%d', opportunity_id, n)) AS quote_key, account_id, amount,
    if(is_won, 'Accepted', if(is_closed AND NOT is_won, 'Rejected', 'Draft')) AS status,
    if(is_won, close_date - 5, NULL) AS approved_date, created_at AS starts_at,
    created_at + INTERVAL 90 DAY AS ends_at, if(is_closed, 'N', 'Y') AS active_flag
FROM numbered
