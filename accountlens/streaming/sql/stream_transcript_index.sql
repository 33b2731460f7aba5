WITH terms AS (
    SELECT file_path, modified_at,
        lower(unnest(regexp_extract_all(content, '[\p{L}\p{N}]+'))) AS term
    FROM call_files
)
SELECT term, count(DISTINCT file_path) AS files, count(*) AS occurrences,
    max(modified_at) AS last_modified
FROM terms GROUP BY term
