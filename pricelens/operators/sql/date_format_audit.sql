, psd AS (
    SELECT c.sheet_id, c.line_no, c.date_text, f.date_format, t.date
    FROM cols c LEFT JOIN formats f USING (sheet_id) JOIN typed t USING (sheet_id, line_no)
)
SELECT date_format, count(DISTINCT sheet_id) AS n_sheets, count(*) AS n_rows, count(date_text) AS n_with_text,
       count(*) FILTER (WHERE date_text IS NOT NULL AND date IS NULL) AS n_unparsed
FROM psd GROUP BY date_format
