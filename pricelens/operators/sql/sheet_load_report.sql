, per_sheet AS (
    SELECT sheet_id, any_value(file_path) AS file_path,
           count(*) FILTER (WHERE line_no > 0 AND len(cells) > 0) AS n_data_lines
    FROM current_lines GROUP BY sheet_id
),
dropped AS (
    SELECT DISTINCT r.sheet_id FROM reader r LEFT JOIN kept k USING (sheet_id, line_no) WHERE k.sheet_id IS NULL
),
obs_counts AS (
    SELECT sheet_id, count(*) AS n_obs, count(*) FILTER (WHERE date IS NULL) AS n_undated
    FROM observations GROUP BY sheet_id
)
SELECT p.sheet_id, p.file_path, CAST(s.width AS INTEGER) AS width, p.n_data_lines,
       coalesce(s.longest > s.width, false) AS rejected, d.sheet_id IS NOT NULL AS header_dropped,
       coalesce(o.n_obs, 0) AS n_observations, coalesce(o.n_undated, 0) AS n_undated, f.date_format
FROM per_sheet p JOIN sheet_shape s USING (sheet_id)
LEFT JOIN dropped d USING (sheet_id)
LEFT JOIN obs_counts o USING (sheet_id)
LEFT JOIN formats f USING (sheet_id)
