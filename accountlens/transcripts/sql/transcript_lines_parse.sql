WITH split AS (
    SELECT file_path, string_split(content, chr(10)) AS lines, ' ' || chr(9) || chr(13) AS padding
    FROM call_files
), lines AS (
    SELECT file_path, padding, trim(unnest(lines), padding) AS line,
        generate_subscripts(lines, 1) AS place
    FROM split
), timed AS (
    SELECT *, line LIKE '%:%' AND line NOT LIKE 'http%' AS has_speaker,
        last_value(if(line LIKE '%-->%', line, NULL) IGNORE NULLS)
            OVER (PARTITION BY file_path ORDER BY place) AS timing
    FROM lines
), spoken AS (
    SELECT *, if(regexp_full_match(timing, '\d\d:\d\d:\d\d\.\d{3} --> \d\d:\d\d:\d\d\.\d{3}'),
        regexp_extract_all(timing, '\d+'), NULL)::BIGINT[] AS t
    FROM timed WHERE line NOT IN ('', 'WEBVTT') AND line NOT LIKE '%-->%'
)
SELECT file_path, row_number() OVER (PARTITION BY file_path ORDER BY place) AS line_no,
    ((t[1] * 60 + t[2]) * 60 + t[3]) * 1000 + t[4] AS start_ms,
    ((t[5] * 60 + t[6]) * 60 + t[7]) * 1000 + t[8] AS end_ms,
    if(has_speaker, trim(split_part(line, ':', 1), padding), NULL) AS speaker,
    if(has_speaker, trim(line[strpos(line, ':') + 1:], padding), line) AS text
FROM spoken
