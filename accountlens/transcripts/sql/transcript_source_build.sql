SELECT file_path,
    replace(trim(regexp_replace(split_part(file_path, '/', -1),
        '_\d{4}-\d\d-\d\d\.txt$', ''), ' '), '_', ' ') AS account_name,
    try_cast(regexp_extract(file_path, '\d{4}-\d\d-\d\d') AS DATE) AS call_date,
    content AS transcript_text
FROM call_files
