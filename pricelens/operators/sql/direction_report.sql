SELECT region,
       CASE WHEN pct IS NULL THEN '→ Not enough data' WHEN pct > 1 THEN '↑ Up' WHEN pct < -1 THEN '↓ Down'
            ELSE '→ Sideways' END AS direction,
       round_even(pct, 1) AS change_pct
FROM chg
