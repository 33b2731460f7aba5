SELECT case_id, case_num, account_id, priority, title, service_level,
    date_diff('minute', opened_at, first_response_at) AS response_min
FROM support_cases WHERE priority = 'P1 - Critical' AND response_min > 60
