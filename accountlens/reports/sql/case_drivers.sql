SELECT product_name, area, sub_area, count(*) AS case_count,
    count(DISTINCT account_id) AS affected_accounts,
    avg(coalesce(resolved_at::DATE, DATE '2026-07-01') - opened_at::DATE) AS avg_days_to_resolve
FROM support_cases GROUP BY ALL HAVING case_count >= 5
