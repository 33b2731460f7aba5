WITH hardware AS (
    SELECT case_id, account_id FROM support_cases JOIN accounts USING (account_id)
    WHERE area = 'Hardware'
)
SELECT family, platform_code, count(DISTINCT serial_num) AS deployed,
    count(DISTINCT case_id) AS rma_count, 100 * rma_count / deployed AS rma_rate_pct
FROM install_base LEFT JOIN hardware USING (account_id)
GROUP BY family, platform_code HAVING deployed > 5
