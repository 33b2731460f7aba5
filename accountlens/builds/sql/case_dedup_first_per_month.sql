SELECT case_id, account_id, title, created_at, date_trunc('month', created_at)::DATE AS month,
    count(*) OVER issue AS filings
FROM support_cases
WINDOW issue AS (PARTITION BY account_id, title, date_trunc('month', created_at))
QUALIFY case_id = min(case_id) OVER issue
