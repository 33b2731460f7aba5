WITH drawn AS (
    SELECT *, ('0x' || left(md5(account_id::VARCHAR), 8))::BIGINT % 5 + 1 AS k FROM accounts
)
SELECT account_id, account_name, region, 'AMER-' || region || '-00' || k AS territory_code,
    region || ' Territory ' || k AS territory_name,
    'VTC-' || region || '-00' || k AS commission_code
FROM drawn
