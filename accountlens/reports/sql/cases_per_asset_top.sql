WITH counted AS (
    SELECT account_id, account_name, region,
        (SELECT count(*) FROM support_cases c WHERE c.account_id = a.account_id) AS total_cases,
        (SELECT count(DISTINCT serial_num) FROM install_base u
            WHERE u.account_id = a.account_id) AS installed_assets
    FROM accounts a
), rated AS (
    SELECT *, total_cases / nullif(installed_assets, 0) AS cases_per_asset FROM counted
)
SELECT row_number() OVER (ORDER BY cases_per_asset DESC, account_id) AS rank, *
FROM rated QUALIFY rank <= 20
