, deliveries AS (
    SELECT file_path, sheet_id, row_number() OVER (PARTITION BY file_path ORDER BY received_at DESC, sheet_id DESC) AS pos,
           count(*) OVER (PARTITION BY file_path) AS n_deliveries
    FROM price_sheets
),
pairs AS (
    SELECT file_path, max(sheet_id) FILTER (WHERE pos = 1) AS sheet_id, max(sheet_id) FILTER (WHERE pos = 2) AS prev_sheet_id,
           max(n_deliveries) AS n_deliveries
    FROM deliveries WHERE n_deliveries >= 2 GROUP BY file_path
),
body AS (SELECT DISTINCT ON (sheet_id, line_no) sheet_id, line_no, cells FROM price_lines
         WHERE line_no > 0 AND len(cells) > 0),
newer AS (SELECT p.file_path, b.line_no, b.cells FROM pairs p JOIN body b ON b.sheet_id = p.sheet_id),
older AS (SELECT p.file_path, b.line_no, b.cells FROM pairs p JOIN body b ON b.sheet_id = p.prev_sheet_id)
SELECT p.file_path, p.sheet_id, p.prev_sheet_id, p.n_deliveries,
       (SELECT count(*) FROM older o WHERE o.file_path = p.file_path) AS prev_lines,
       (SELECT count(*) FROM newer n WHERE n.file_path = p.file_path) AS new_lines,
       (SELECT count(*) FROM newer n JOIN older o ON n.file_path = o.file_path AND n.line_no = o.line_no
        AND n.cells = o.cells WHERE n.file_path = p.file_path) AS same_lines
FROM pairs p
