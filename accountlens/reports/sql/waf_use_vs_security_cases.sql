WITH listed AS (
    SELECT account_id, account_name, avg(waf) AS avg_waf,
        (SELECT count(*) FROM support_cases c
            WHERE c.account_id = a.account_id AND area = 'Security') AS security_cases
    FROM accounts a JOIN telemetry_daily USING (account_id)
    WHERE current_flag = 'Y' GROUP BY account_id, account_name
)
SELECT row_number() OVER (ORDER BY security_cases DESC, account_id) AS rank, *
FROM listed QUALIFY rank <= 20
