, m AS (
    SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, egg_type, avg(price_vnd) AS avg_price,
           count(*) AS n_rows
    FROM observations WHERE date IS NOT NULL AND region IS NOT NULL GROUP BY region, month, egg_type
)
SELECT m.region, m.month, m.egg_type, m.avg_price, m.n_rows, b.avg_price AS base_price,
       CASE WHEN b.avg_price <> 0 THEN m.avg_price / b.avg_price END AS premium_ratio
FROM m LEFT JOIN m b ON b.region = m.region AND b.month = m.month AND b.egg_type = 'General egg prices'
