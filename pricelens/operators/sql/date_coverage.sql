SELECT CAST(min(date) AS DATE) AS first_date, CAST(max(date) AS DATE) AS last_date, count(*) > 0 AS has_rows
FROM observations
