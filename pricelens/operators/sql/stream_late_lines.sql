, arrivals AS (
    SELECT s.sheet_id, s.received_at, s.rn, max(o.date) AS max_date
    FROM ranked_sheets s LEFT JOIN observations o USING (sheet_id) GROUP BY ALL
),
marks AS (
    SELECT sheet_id, received_at, rn,
           max(max_date) OVER (ORDER BY received_at, sheet_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 14 DAY AS watermark
    FROM arrivals
)
SELECT o.sheet_id, o.line_no, o.date, m.watermark, m.received_at
FROM observations o JOIN marks m USING (sheet_id) WHERE o.date < m.watermark AND m.rn = 1
