, sstats AS (
    SELECT selection_id, any_value(sel_region) AS sel_region, region, stddev_samp(avg_price) AS std_price,
           avg(avg_price) AS mean_price, count(*) AS n_weeks
    FROM bweekly GROUP BY selection_id, region
),
sthr AS (
    SELECT selection_id,
           CASE WHEN count(std_price) >= 3 THEN quantile_cont(std_price, 0.33) ELSE median(std_price) END AS q1,
           CASE WHEN count(std_price) >= 3 THEN quantile_cont(std_price, 0.66) ELSE median(std_price) END AS q2
    FROM sstats GROUP BY selection_id
),
slevels AS (
    SELECT s.selection_id, s.region, s.std_price, s.mean_price, s.n_weeks,
           CASE WHEN std_price IS NULL THEN 'Not enough data' WHEN std_price <= q1 THEN 'Stable'
                WHEN std_price <= q2 THEN 'Moderate' ELSE 'Risky' END AS volatility_level
    FROM sstats s JOIN sthr t USING (selection_id)
    WHERE s.sel_region IS NULL OR s.region = s.sel_region
)
