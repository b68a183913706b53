, chain AS (
    SELECT sheet_id, file_path, received_at, CAST(row_number() OVER w AS INT) AS revision, lag(sheet_id) OVER w AS prev_sheet_id
    FROM price_sheets WINDOW w AS (PARTITION BY file_path ORDER BY received_at, sheet_id)
),
body AS (SELECT DISTINCT ON (sheet_id, line_no) sheet_id, line_no, cells FROM price_lines WHERE line_no > 0 AND len(cells) > 0),
sizes AS (SELECT sheet_id, count(*) AS n FROM body GROUP BY ALL),
both_ AS (
    SELECT c.sheet_id, count(*) AS n, count(*) FILTER (WHERE a.cells <> b.cells) AS n_changed
    FROM chain c JOIN body a ON a.sheet_id = c.sheet_id JOIN body b ON b.sheet_id = c.prev_sheet_id AND b.line_no = a.line_no
    GROUP BY ALL
)
SELECT c.sheet_id, file_path, received_at, revision, prev_sheet_id, coalesce(s.n, 0) AS n_lines,
       coalesce(s.n, 0) - coalesce(k.n, 0) AS n_added, coalesce(p.n, 0) - coalesce(k.n, 0) AS n_removed,
       coalesce(n_changed, 0) AS n_changed
FROM chain c LEFT JOIN sizes s ON s.sheet_id = c.sheet_id LEFT JOIN sizes p ON p.sheet_id = c.prev_sheet_id
LEFT JOIN both_ k ON k.sheet_id = c.sheet_id
