WITH days AS (
    SELECT d::DATE AS calendar_date, year(d) + (month(d) > 1)::INT AS fiscal_year,
        (month(d) + 10) % 12 AS months_in,
        (date_trunc('month', d) - to_months((months_in % 3)::INT))::DATE AS quarter_start,
        (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end
    FROM generate_series(DATE '2023-02-01', DATE '2027-01-31', INTERVAL 1 DAY) t(d)
)
SELECT fiscal_year, printf('Q%d', months_in // 3 + 1) AS fiscal_quarter,
    quarter_start = DATE '2026-05-01' AS is_current_quarter,
    count(DISTINCT calendar_date) AS days, count(opportunity_id) AS won_deals,
    coalesce(sum(booking), 0) AS bookings
FROM days LEFT JOIN opportunities ON close_date = calendar_date AND is_won
GROUP BY ALL
