, mw AS (
    SELECT region, week_end, market, avg(price_vnd) AS avg_price FROM dweekly WHERE market IS NOT NULL
    GROUP BY region, week_end, market
)
SELECT region, week_end, count(*) AS n_markets, min(avg_price) AS low_market_price,
       max(avg_price) AS high_market_price, arg_min(market, (avg_price, market)) AS low_market,
       arg_max(market, (avg_price, market)) AS high_market,
       CASE WHEN min(avg_price) <> 0 THEN max(avg_price) / min(avg_price) END AS high_low_ratio
FROM mw GROUP BY region, week_end HAVING count(*) >= 2
