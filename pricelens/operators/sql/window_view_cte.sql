, anchor AS (SELECT max(date) AS a FROM observations),
windows AS (SELECT * FROM (VALUES (30), (60), (90), (NULL)) AS t(window_days)),
wv AS (
    SELECT CAST(w.window_days AS INTEGER) AS window_days, o.*
    FROM windows w CROSS JOIN anchor
    JOIN observations o ON w.window_days IS NULL OR anchor.a IS NULL OR o.date IS NULL
                           OR o.date >= anchor.a - to_days(CAST(w.window_days AS INTEGER))
)
