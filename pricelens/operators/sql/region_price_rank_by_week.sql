SELECT week_end, region, avg_price,
       CAST(rank() OVER (PARTITION BY week_end ORDER BY avg_price DESC) AS INTEGER) AS price_rank,
       CAST(count(*) OVER (PARTITION BY week_end) AS INTEGER) AS n_regions
FROM weekly
