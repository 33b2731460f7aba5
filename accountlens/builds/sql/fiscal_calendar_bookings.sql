WITH days AS (
    SELECT d::DATE AS calendar_date, year(d) + (month(d) > 1)::INT AS fiscal_year,
        (month(d) + 10) % 12 AS months_in,
        (date_trunc('month', d) - to_months((months_in % 3)::INT))::DATE AS quarter_start,
        (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end
    FROM generate_series(DATE '2023-02-01', DATE '2027-01-31', INTERVAL 1 DAY) t(d)
), won AS (
    SELECT close_date, count(*) AS won_deals, sum(booking) AS bookings
    FROM opportunities WHERE is_won GROUP BY close_date
)
SELECT calendar_date, strftime(calendar_date, '%Y%m%d')::INT AS date_key,
    strftime(calendar_date, '%a') AS day_name, week(calendar_date) AS iso_week,
    isodow(calendar_date) <= 5 AS is_weekday, fiscal_year,
    printf('FY%d-M%02d', fiscal_year, months_in + 1) AS fiscal_month,
    printf('Q%d', months_in // 3 + 1) AS fiscal_quarter, quarter_start, quarter_end,
    (calendar_date - quarter_start + 6) // 7 + 1 AS quarter_week,
    quarter_start = DATE '2026-05-01' AS is_current_quarter,
    coalesce(won_deals, 0) AS won_deals, coalesce(bookings, 0) AS bookings
FROM days LEFT JOIN won ON close_date = calendar_date
