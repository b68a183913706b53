, s_rm AS (SELECT selection_id, count(DISTINCT region) AS n FROM sv WHERE region IS NOT NULL GROUP BY selection_id),
s_wk AS (SELECT selection_id, count(*) AS n FROM sweekly GROUP BY selection_id),
s_dir AS (SELECT selection_id, count(DISTINCT region) AS n FROM sweekly GROUP BY selection_id),
s_vol AS (SELECT selection_id, count(*) AS n FROM slevels GROUP BY selection_id),
s_has AS (SELECT selection_id, count(*) > 0 AS has_rows FROM sv GROUP BY selection_id)
SELECT s.selection_id, coalesce(h.has_rows, false) AS has_rows, coalesce(rm.n, 0) AS n_region_rows,
       coalesce(wk.n, 0) AS n_week_rows, coalesce(d.n, 0) AS n_direction_rows, coalesce(v.n, 0) AS n_volatility_rows
FROM saved_selections s
LEFT JOIN s_has h USING (selection_id) LEFT JOIN s_rm rm USING (selection_id) LEFT JOIN s_wk wk USING (selection_id)
LEFT JOIN s_dir d USING (selection_id) LEFT JOIN s_vol v USING (selection_id)
