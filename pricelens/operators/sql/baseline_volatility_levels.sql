SELECT region, std_price, mean_price, n_weeks, volatility_level FROM levels
