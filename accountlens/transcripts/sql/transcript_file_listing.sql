SELECT row_number() OVER (ORDER BY modified_at DESC, file_path) AS rank, file_path, modified_at,
    strlen(content) AS size_bytes, count(*) OVER () AS total_files,
    sum(strlen(content)) OVER ()::BIGINT AS total_bytes
FROM call_files QUALIFY rank <= 10
