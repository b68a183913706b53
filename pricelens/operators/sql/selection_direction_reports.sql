, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY selection_id, region ORDER BY week_end DESC) AS rn,
           count(*) OVER (PARTITION BY selection_id, region) AS n
    FROM sweekly
),
rvp AS (
    SELECT selection_id, region,
           CASE WHEN max(n) >= 4 THEN avg(avg_price) FILTER (WHERE rn IN (3, 4)) END AS prev_avg,
           CASE WHEN max(n) >= 4 THEN avg(avg_price) FILTER (WHERE rn <= 2) END AS last_avg
    FROM ranked GROUP BY selection_id, region
),
chg AS (SELECT selection_id, region, CASE WHEN prev_avg <> 0 THEN (last_avg - prev_avg) / prev_avg * 100 END AS pct
        FROM rvp)
SELECT selection_id, region,
       CASE WHEN pct IS NULL THEN '→ Not enough data' WHEN pct > 1 THEN '↑ Up' WHEN pct < -1 THEN '↓ Down'
            ELSE '→ Sideways' END AS direction,
       round_even(pct, 1) AS change_pct
FROM chg
