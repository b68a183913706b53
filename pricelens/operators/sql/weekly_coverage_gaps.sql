, r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY week_end DESC) AS rn FROM weekly)
SELECT region, min(week_end) AS first_week, max(week_end) AS last_week, count(*) AS n_weeks,
       CAST((max(week_end) - min(week_end)) / 7 + 1 - count(*) AS BIGINT) AS n_missing_weeks,
       CAST((max(week_end) - max(week_end) FILTER (WHERE rn = 2)) / 7 - 1 AS BIGINT) AS last_gap_weeks
FROM r GROUP BY region
