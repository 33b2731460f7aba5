WITH calls AS (
    SELECT account_id, account_name, file_path, content,
        try_cast(left(right(file_path, 14), 10) AS DATE) AS call_date
    FROM accounts
    JOIN call_files ON left(split_part(file_path, '/', -1), -15)
        = regexp_replace(replace(replace(account_name, ' ', '_'), '&', 'and'), '[''.]', '', 'g')
    WHERE regexp_matches(file_path, '_\d{4}-\d\d-\d\d\.txt$')
), holdings AS (
    SELECT account_id, bool_or(line_type = 'Hardware') AS hardware,
        bool_or(family = 'Cloud') AS cloud, bool_or(sku = 'CLD-BOT') AS bot
    FROM opportunity_lines LEFT JOIN products USING (sku) GROUP BY account_id
), firewall AS (
    SELECT account_id, avg(waf) AS avg_waf FROM telemetry_daily
    WHERE observation_date >= DATE '2026-05-02' GROUP BY account_id
), gaps AS (
    SELECT account_id, 'hardware_no_cloud' AS gap FROM holdings WHERE hardware AND cloud IS NOT TRUE
    UNION ALL
    SELECT account_id, 'waf_no_bot' FROM firewall LEFT JOIN holdings USING (account_id)
    WHERE avg_waf > 25 AND bot IS NOT TRUE
)
SELECT account_id, gap, a.account_name, avg_waf, max(call_date) AS latest_call_date,
    count(*) FILTER (content ILIKE '%security%') AS security_calls
FROM accounts a
JOIN gaps USING (account_id)
LEFT JOIN firewall USING (account_id)
LEFT JOIN calls USING (account_id)
GROUP BY ALL
