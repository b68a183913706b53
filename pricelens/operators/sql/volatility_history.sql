, months AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)),
                                        INTERVAL 1 MONTH)) AS m FROM observations)
),
mw AS (
    SELECT m.month_end, o.region, CAST(o.date AS DATE) + CAST((7 - isodow(o.date)) % 7 AS INTEGER) AS week_end,
           avg(o.price_vnd) AS avg_price
    FROM months m JOIN observations o ON CAST(o.date AS DATE) <= m.month_end
    WHERE o.region IS NOT NULL
    GROUP BY m.month_end, o.region, week_end
),
ms AS (SELECT month_end, region, stddev_samp(avg_price) AS std_price, count(*) AS n_weeks FROM mw
       GROUP BY month_end, region),
mt AS (SELECT month_end,
              CASE WHEN count(std_price) >= 3 THEN quantile_cont(std_price, 0.33) ELSE median(std_price) END AS q1,
              CASE WHEN count(std_price) >= 3 THEN quantile_cont(std_price, 0.66) ELSE median(std_price) END AS q2
       FROM ms GROUP BY month_end)
SELECT month_end, region, std_price, n_weeks,
       CASE WHEN std_price IS NULL THEN 'Not enough data' WHEN std_price <= q1 THEN 'Stable'
            WHEN std_price <= q2 THEN 'Moderate' ELSE 'Risky' END AS volatility_level
FROM ms JOIN mt USING (month_end)
