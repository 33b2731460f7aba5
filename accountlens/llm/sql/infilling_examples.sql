WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\n]*\n|[^\n]+') AS lines,
           list_transform([1, 9, 17, 25],
                          lambda start: ('0x' || substr(sha256('7:' || doc_id), start, 8))::BIGINT) AS draws
    FROM documents
), drawn AS (
    SELECT *, len(lines) AS n,
           least(draws[1] % (len(lines) + 1), draws[2] % (len(lines) + 1)) AS low,
           greatest(draws[1] % (len(lines) + 1), draws[2] % (len(lines) + 1)) AS high,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM split
), parts AS (
    SELECT *, coalesce(array_to_string(lines[1:low], ''), '') AS prefix,
           coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1:n], ''), '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts
