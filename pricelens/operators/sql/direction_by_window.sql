, w AS (SELECT window_days, region, CAST(date AS DATE) + CAST((7 - isodow(date)) % 7 AS INTEGER) AS week_end, avg(price_vnd) AS avg_price FROM wv
        WHERE date IS NOT NULL AND region IS NOT NULL GROUP BY window_days, region, week_end),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_days, region ORDER BY week_end DESC) AS rn,
                  count(*) OVER (PARTITION BY window_days, region) AS n FROM w),
rvp AS (SELECT window_days, region,
               CASE WHEN max(n) >= 4 THEN avg(avg_price) FILTER (WHERE rn IN (3, 4)) END AS prev_avg,
               CASE WHEN max(n) >= 4 THEN avg(avg_price) FILTER (WHERE rn <= 2) END AS last_avg
        FROM ranked GROUP BY window_days, region),
chg AS (SELECT window_days, region, CASE WHEN prev_avg <> 0 THEN (last_avg - prev_avg) / prev_avg * 100 END AS pct
        FROM rvp)
SELECT window_days, region,
       CASE WHEN pct IS NULL THEN '→ Not enough data' WHEN pct > 1 THEN '↑ Up' WHEN pct < -1 THEN '↓ Down'
            ELSE '→ Sideways' END AS direction,
       round_even(pct, 1) AS change_pct
FROM chg
