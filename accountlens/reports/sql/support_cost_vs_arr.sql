WITH load AS (
    SELECT account_id, account_name, region, count(case_id) AS total_cases
    FROM accounts LEFT JOIN support_cases USING (account_id) GROUP BY ALL
), revenue AS (
    SELECT account_id, sum(arr) AS account_arr, sum(arr) FILTER (is_won) AS won_arr
    FROM opportunities GROUP BY account_id
)
SELECT load.*, 350 * total_cases AS support_cost, account_arr, won_arr,
    100 * support_cost / nullif(account_arr, 0)::DOUBLE AS cost_pct_of_arr,
    won_arr::DOUBLE / nullif(total_cases, 0) AS won_arr_per_case
FROM load LEFT JOIN revenue USING (account_id)
