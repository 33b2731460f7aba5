WITH speed AS (
    SELECT account_id, account_name, count(*) AS resolved_cases,
        count(*) FILTER (date_diff('minute', opened_at, resolved_at) <= 1440) AS within_day,
        100 * within_day / resolved_cases AS one_day_pct
    FROM accounts JOIN support_cases USING (account_id)
    WHERE opened_at IS NOT NULL AND resolved_at IS NOT NULL
    GROUP BY account_id, account_name
)
SELECT row_number() OVER (ORDER BY one_day_pct, account_id) AS rank, *
FROM speed QUALIFY rank <= 20
