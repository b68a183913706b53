SELECT selection_id, region, avg(price_vnd) AS avg_price, round_even(avg(price_vnd), 0) AS avg_price_rounded
FROM sv WHERE region IS NOT NULL GROUP BY selection_id, region
