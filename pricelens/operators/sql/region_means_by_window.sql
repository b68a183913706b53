SELECT window_days, region, avg(price_vnd) AS avg_price, round_even(avg(price_vnd), 0) AS avg_price_rounded
FROM wv WHERE region IS NOT NULL GROUP BY window_days, region
