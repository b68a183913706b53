SELECT l.sheet_id, l.line_no,
       CASE WHEN s.longest > s.width THEN 'overlong_sheet'
            WHEN k.sheet_id IS NULL THEN 'embedded_header'
            ELSE 'no_price' END AS reason,
       l.cells[5] AS raw_price, l.cells
FROM current_lines l JOIN sheet_shape s USING (sheet_id)
LEFT JOIN kept k USING (sheet_id, line_no)
LEFT JOIN observations o USING (sheet_id, line_no)
WHERE l.line_no > 0 AND len(l.cells) > 0 AND o.sheet_id IS NULL
