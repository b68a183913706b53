SELECT o.sheet_id, CAST(min(o.date) AS DATE) AS first_date, CAST(max(o.date) AS DATE) AS last_date,
       any_value(s.received_at) AS received_at,
       CAST(CAST(any_value(s.received_at) AS DATE) - CAST(max(o.date) AS DATE) AS INTEGER) AS lag_days
FROM observations o JOIN ranked_sheets s ON s.sheet_id = o.sheet_id AND s.rn = 1
WHERE o.date IS NOT NULL GROUP BY o.sheet_id
