, w AS (SELECT egg_type, region, week_end, avg(price_vnd) AS avg_price FROM dweekly WHERE egg_type IS NOT NULL
        GROUP BY egg_type, region, week_end),
st AS (SELECT egg_type, region, stddev_samp(avg_price) AS std_price, avg(avg_price) AS mean_price, count(*) AS n_weeks
       FROM w GROUP BY egg_type, region),
th AS (SELECT egg_type,
              CASE WHEN count(std_price) >= 3 THEN quantile_cont(std_price, 0.33) ELSE median(std_price) END AS q1,
              CASE WHEN count(std_price) >= 3 THEN quantile_cont(std_price, 0.66) ELSE median(std_price) END AS q2
       FROM st GROUP BY egg_type)
SELECT egg_type, region, std_price, mean_price, n_weeks,
       CASE WHEN std_price IS NULL THEN 'Not enough data' WHEN std_price <= q1 THEN 'Stable'
            WHEN std_price <= q2 THEN 'Moderate' ELSE 'Risky' END AS volatility_level
FROM st JOIN th USING (egg_type)
