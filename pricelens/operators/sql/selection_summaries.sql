SELECT s.selection_id, CAST(min(v.date) AS DATE) AS first_date, CAST(max(v.date) AS DATE) AS last_date,
       count(v.sheet_id) > 0 AS has_rows, avg(v.price_vnd) AS avg_price, stddev_samp(v.price_vnd) AS std_price,
       count(v.sheet_id) AS n_rows
FROM saved_selections s LEFT JOIN sv v USING (selection_id)
GROUP BY s.selection_id
