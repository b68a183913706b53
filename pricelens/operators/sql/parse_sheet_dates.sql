SELECT c.sheet_id, c.line_no, c.date_text, f.date_format, t.date
FROM cols c LEFT JOIN formats f USING (sheet_id) JOIN typed t USING (sheet_id, line_no)
