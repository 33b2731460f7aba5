WITH terms AS (
    SELECT file_path, modified_at,
        lower(unnest(regexp_extract_all(content, '[\p{L}\p{N}]+'))) AS term
    FROM call_files
), themes AS (
    SELECT theme, unnest(string_split(words, ' ')) AS term
    FROM (VALUES ('competitive', 'competitor alternative'),
        ('fiscal', 'budget fiscal procurement'),
        ('restructuring', 'reorg merger layoffs restructuring'),
        ('tech_change', 'migration containers modernization'),
        ('positive', 'delighted reliable impressed'),
        ('negative', 'outage frustrated latency')) t(theme, words)
)
SELECT file_path, theme, count(*) AS mentions, count(DISTINCT term) AS distinct_terms
FROM terms JOIN themes USING (term)
GROUP BY ALL
