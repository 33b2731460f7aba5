WITH returning_accounts AS (
    SELECT account_id, account_name, count(*) AS rma_count
    FROM accounts JOIN support_cases USING (account_id) WHERE area = 'Hardware' GROUP BY ALL
), losses AS (
    SELECT account_id, account_name, rma_count,
        count(*) FILTER (stage = 'Closed Lost') AS lost_deals,
        sum(amount) FILTER (is_closed AND NOT is_won) AS lost_amount
    FROM returning_accounts LEFT JOIN opportunities USING (account_id) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY lost_amount DESC, account_id) AS rank, *
FROM losses QUALIFY rank <= 10
