SELECT row_number() OVER (ORDER BY count(*) DESC, product_name, area, sub_area) AS rank,
    product_name, area, sub_area, count(*) AS case_count,
    avg(coalesce(resolved_at::DATE, DATE '2026-07-01') - opened_at::DATE) AS avg_days_to_resolve
FROM support_cases GROUP BY product_name, area, sub_area QUALIFY rank <= 25
