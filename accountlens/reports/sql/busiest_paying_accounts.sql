WITH paying AS (
    SELECT account_id, account_name, sum(arr) AS won_arr
    FROM accounts JOIN opportunities USING (account_id) WHERE is_won GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY count(case_id) DESC, account_id) AS rank, account_id,
    account_name, won_arr, count(case_id) AS total_cases,
    won_arr::DOUBLE / nullif(total_cases, 0) AS won_arr_per_case
FROM paying LEFT JOIN support_cases USING (account_id)
GROUP BY account_id, account_name, won_arr QUALIFY rank <= 20
