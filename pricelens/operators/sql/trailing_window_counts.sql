, anchor AS (SELECT max(date) AS a FROM observations),
windows AS (SELECT * FROM (VALUES (30), (60), (90), (NULL)) AS w(window_days))
SELECT CAST(w.window_days AS INTEGER) AS window_days,
       count(o.sheet_id) AS n_rows, count(o.date) AS n_dated_rows
FROM windows w CROSS JOIN anchor
LEFT JOIN observations o ON w.window_days IS NULL OR anchor.a IS NULL OR o.date IS NULL
                            OR o.date >= anchor.a - to_days(CAST(w.window_days AS INTEGER))
GROUP BY w.window_days
