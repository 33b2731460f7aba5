WITH calls AS (
    SELECT account_id, account_name, file_path, content,
        try_cast(left(right(file_path, 14), 10) AS DATE) AS call_date
    FROM accounts
    JOIN call_files ON left(split_part(file_path, '/', -1), -15)
        = regexp_replace(replace(replace(account_name, ' ', '_'), '&', 'and'), '[''.]', '', 'g')
    WHERE regexp_matches(file_path, '_\d{4}-\d\d-\d\d\.txt$')
)
SELECT account_id, file_path, account_name, call_date,
    row_number() OVER (PARTITION BY account_id ORDER BY call_date DESC, file_path) AS recency_rank,
    count(*) OVER (PARTITION BY account_id) AS calls_on_file
FROM calls
