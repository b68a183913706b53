, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY region ORDER BY week_end DESC) AS rn,
           count(*) OVER (PARTITION BY region) AS n
    FROM weekly
),
rvp AS (
    SELECT region,
           CASE WHEN max(n) >= 4 THEN avg(avg_price) FILTER (WHERE rn IN (3, 4)) END AS prev_avg,
           CASE WHEN max(n) >= 4 THEN avg(avg_price) FILTER (WHERE rn <= 2) END AS last_avg,
           max(n) AS n_weeks
    FROM ranked GROUP BY region
),
chg AS (SELECT region, CASE WHEN prev_avg <> 0 THEN (last_avg - prev_avg) / prev_avg * 100 END AS pct FROM rvp)
