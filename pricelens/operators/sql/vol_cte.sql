, stats AS (
    SELECT region, stddev_samp(avg_price) AS std_price, avg(avg_price) AS mean_price, count(*) AS n_weeks
    FROM weekly GROUP BY region
),
thresholds AS (
    SELECT CASE WHEN count(std_price) >= 3 THEN quantile_cont(std_price, 0.33) ELSE median(std_price) END AS q1,
           CASE WHEN count(std_price) >= 3 THEN quantile_cont(std_price, 0.66) ELSE median(std_price) END AS q2,
           count(std_price) AS n_regions
    FROM stats
),
levels AS (
    SELECT s.*, CASE WHEN std_price IS NULL THEN 'Not enough data' WHEN std_price <= q1 THEN 'Stable'
                     WHEN std_price <= q2 THEN 'Moderate' ELSE 'Risky' END AS volatility_level
    FROM stats s, thresholds
)
