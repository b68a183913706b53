, line_status AS (
    SELECT l.sheet_id, l.line_no, p.num[2] AS selling,
           CASE WHEN s.longest > s.width THEN 'overlong_sheet'
                WHEN k.sheet_id IS NULL THEN 'embedded_header'
                WHEN p.num[2] IS NULL OR (SELECT factor FROM scale) IS NULL THEN 'no_price'
                ELSE 'ok' END AS status
    FROM current_lines l JOIN sheet_shape s USING (sheet_id)
    LEFT JOIN kept k USING (sheet_id, line_no)
    LEFT JOIN parsed p USING (sheet_id, line_no)
    WHERE l.line_no > 0 AND len(l.cells) > 0
)
SELECT ps.source_kind, ps.uploader, count(DISTINCT ls.sheet_id) AS n_sheets, count(*) AS n_data_lines,
       count(*) FILTER (WHERE status = 'ok') AS n_observations,
       count(*) FILTER (WHERE status = 'overlong_sheet') AS n_overlong_sheet,
       count(*) FILTER (WHERE status = 'embedded_header') AS n_embedded_header,
       count(*) FILTER (WHERE status = 'no_price') AS n_no_price,
       count(*) FILTER (WHERE status = 'ok' AND CASE WHEN (SELECT factor FROM scale) = 1000.0 THEN selling >= 100
                                                   ELSE selling > 0 AND selling < 100 END) AS n_unit_mismatch,
       (count(*) FILTER (WHERE status = 'ok')) / count(*) AS observed_share
FROM line_status ls JOIN price_sheets ps USING (sheet_id)
GROUP BY ps.source_kind, ps.uploader
