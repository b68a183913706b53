SELECT market, region, week_end, avg(price_vnd) AS avg_price FROM dweekly WHERE market IS NOT NULL
GROUP BY market, region, week_end
