, h AS (
    SELECT region, week_end,
           CASE WHEN row_number() OVER w >= 4 THEN (lag(avg_price, 3) OVER w + lag(avg_price, 2) OVER w) / 2 END AS prev_avg,
           CASE WHEN row_number() OVER w >= 4 THEN (lag(avg_price, 1) OVER w + avg_price) / 2 END AS last_avg,
           (lead(avg_price, 1) OVER w + lead(avg_price, 2) OVER w) / 2 AS outcome
    FROM weekly WINDOW w AS (PARTITION BY region ORDER BY week_end)
),
sig AS (
    SELECT *, CASE WHEN prev_avg <> 0 THEN (last_avg - prev_avg) / prev_avg * 100 END AS pct FROM h
)
SELECT region, count(*) AS n_signals,
       count(*) FILTER (WHERE (pct > 1 AND outcome > last_avg) OR (pct < -1 AND outcome < last_avg)) AS n_hits,
       count(*) FILTER (WHERE (pct > 1 AND outcome > last_avg) OR (pct < -1 AND outcome < last_avg)) / count(*) AS hit_rate
FROM sig WHERE (pct > 1 OR pct < -1) AND outcome IS NOT NULL GROUP BY region
