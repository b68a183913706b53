SELECT region, std_price, volatility_level,
       CAST(row_number() OVER (ORDER BY std_price DESC NULLS LAST, region ASC) AS INTEGER) AS vol_rank
FROM levels
