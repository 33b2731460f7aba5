WITH RECURSIVE tree AS (
    SELECT account_id, account_id AS root_account_id, 0 AS depth
    FROM accounts
    WHERE parent_account_id IS NULL OR parent_account_id = account_id
        OR parent_account_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT child.account_id, root_account_id, depth + 1
    FROM tree JOIN accounts child ON child.parent_account_id = tree.account_id
    WHERE child.account_id <> tree.account_id
), members AS (
    SELECT *,
        (SELECT sum(arr) FROM opportunities o WHERE o.account_id = t.account_id AND is_won) AS arr,
        (SELECT count(*) FROM support_cases c
            WHERE c.account_id = t.account_id AND status NOT IN ('Closed', 'Resolved')) AS cases
    FROM tree t
), families AS (
    SELECT account_id, root_account_id, depth, count(*) OVER family AS family_accounts,
        coalesce(sum(arr) OVER family, 0) AS family_won_arr,
        (sum(cases) OVER family)::BIGINT AS family_open_cases
    FROM members WINDOW family AS (PARTITION BY root_account_id)
)
SELECT account_id, families.* EXCLUDE (account_id)
FROM accounts LEFT JOIN families USING (account_id)
