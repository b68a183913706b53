, h AS (
    SELECT region, week_end,
           CASE WHEN row_number() OVER w >= 4 THEN (lag(avg_price, 3) OVER w + lag(avg_price, 2) OVER w) / 2 END AS prev_avg,
           CASE WHEN row_number() OVER w >= 4 THEN (lag(avg_price, 1) OVER w + avg_price) / 2 END AS last_avg
    FROM weekly WINDOW w AS (PARTITION BY region ORDER BY week_end)
),
hc AS (SELECT *, CASE WHEN prev_avg <> 0 THEN (last_avg - prev_avg) / prev_avg * 100 END AS pct FROM h)
SELECT region, week_end, prev_avg, last_avg,
       CASE WHEN pct IS NULL THEN '→ Not enough data' WHEN pct > 1 THEN '↑ Up' WHEN pct < -1 THEN '↓ Down'
            ELSE '→ Sideways' END AS direction,
       round_even(pct, 1) AS change_pct
FROM hc
