SELECT count(num[2]) AS n_prices, median(num[2]) AS median_price, median(num[2]) < 100 AS scaled,
       CASE WHEN median(num[2]) < 100 THEN 1000.0 WHEN median(num[2]) >= 100 THEN 1.0 END AS factor
FROM parsed
