SELECT egg_type, region, week_end, avg(price_vnd) AS avg_price FROM dweekly WHERE egg_type IS NOT NULL
GROUP BY egg_type, region, week_end
