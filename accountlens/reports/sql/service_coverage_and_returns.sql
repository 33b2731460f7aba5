WITH units AS (
    SELECT account_id, row_number() OVER () AS unit,
        if(service_end_at > TIMESTAMP '2026-07-01', 'Active Support', 'Lapsed') AS support_status
    FROM install_base
), hardware AS (
    SELECT case_id, account_id FROM support_cases JOIN accounts USING (account_id)
    WHERE area = 'Hardware'
)
SELECT support_status, count(DISTINCT unit) AS asset_rows,
    count(DISTINCT account_id) AS account_count, count(DISTINCT case_id) AS rma_count
FROM units LEFT JOIN hardware USING (account_id) GROUP BY support_status
